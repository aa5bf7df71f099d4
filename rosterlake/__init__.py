"""Incremental loads, SCD Type 2 history, data quality and auditing for an HR warehouse on Spark."""

__version__ = "0.1.0"
