"""End-to-end jobs. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables defined in ``rosterlake.sources.inputs``. Jobs that persist
tables write them to a new directory under ``spark.checkpoint.dir``. Each module has a companion
``<module>_sql`` with equivalent DuckDB SQL, and the tests compare the results of the two.
"""
