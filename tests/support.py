"""Shared test helpers for Spark session setup, collecting rows, and comparing results with SQL."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rosterlake.sources.inputs import SCHEMAS


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def start_session(temp_dir: Path) -> SparkSession:
    """Start a local Spark session in a time zone with DST; results must not depend on the time zone."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.leafNodeDefaultParallelism", "3")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, with nulls first."""

    def sort_key(value: object) -> tuple:
        return (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting a subset of columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir`` and return column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        return result.columns, sort_rows(result.fetchall())


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in order, within floating-point tolerance."""

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10)
        return a == b and type(a) is type(b)

    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    utils = df.sparkSession._jvm.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def watching_writes(inspect_plan: Callable[[str], object]) -> Iterator[None]:
    """Call ``inspect_plan`` with each DataFrame's physical plan before it is written as Parquet."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, *args, **options):
        inspect_plan(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", inspect_and_write):
        yield
