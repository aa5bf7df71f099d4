"""Read delivered files and validate them against a declared schema."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, count
from pyspark.sql.types import StructType

from rosterlake.sources.literals import as_schema

# Standard CSV: a header row, quotes escaped by doubling, and no whitespace trimming.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class DeliverySchemaError(ValueError):
    """Raised when a delivery is missing required columns."""


def read_delivery(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the columns in ``schema`` from a directory of Parquet files.

    Raises ``DeliverySchemaError`` if any non-empty file is missing a column. Spark reads missing
    columns as nulls, so the executors count the non-null values in every file. Files with an all-null
    column then have their schema checked to determine whether the column is actually missing.
    """
    schema = as_schema(schema)

    def require_columns(parquet_path: str) -> None:
        actual_columns = spark.read.parquet(parquet_path).columns
        if missing := [name for name in schema.names if name not in actual_columns]:
            raise DeliverySchemaError(
                f"The delivery at {parquet_path} lacks {', '.join(missing)}"
            )

    df = spark.read.schema(schema).parquet(path)
    min_non_null_count = array_min(array(*map(count, schema.names)))
    file_counts_df = df.groupBy("_metadata.file_path").agg(
        min_non_null_count.alias("values")
    )
    require_columns(path)
    for row in file_counts_df.where("values = 0").collect():
        require_columns(unquote(row.file_path))
    return df


def read_csv_list(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a manually maintained CSV reference list with the given schema.

    The read is lazy, so an invalid header, field count or value fails the job that writes the list.
    """
    strict_options = {"mode": "FAILFAST", "enforceSchema": "false", "multiLine": "true"}
    return spark.read.schema(schema).options(**CSV_OPTIONS, **strict_options).csv(path)
