"""Data quality rules. A rule passes if it returns no failures. Null values fail only ``not_null``.

To define a custom rule, write a function that returns a ``Rule``::

    def at_most(column, limit):
        return Rule("at_most", column, F.col(column) > limit, severity=ERROR)
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from rosterlake.functions.dates import day_of
from rosterlake.functions.text import is_blank
from rosterlake.operators.profiling import row_count
from rosterlake.operators.skew import join_on_keys, salted_join

WARN = "warn"
ERROR = "error"


class QualityError(RuntimeError):
    """Raised when a required data quality check fails."""


@dataclass(frozen=True, eq=False)
class Rule:
    """A named check on a column, or on the whole table if ``column`` is ``None``.

    ``fails`` is either a predicate that is true for failing rows, or a function that takes a DataFrame
    and returns its failures. Prefer a predicate: a suite evaluates all of a table's predicates in one scan.
    """

    name: str
    column: str | None
    fails: Column | Callable[[DataFrame], DataFrame]
    severity: str = WARN

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"Rule {self.name} has the unknown severity {self.severity!r}"
            )

    @property
    def is_row_level(self) -> bool:
        """Whether the rule can be evaluated on each row independently."""
        return isinstance(self.fails, Column)

    def failures(self, df: DataFrame) -> DataFrame:
        """Evaluate the rule against ``df`` and return its failures."""
        return df.where(self.fails) if self.is_row_level else self.fails(df)


def not_null(column: str) -> Rule:
    """Flag rows where ``column`` is null."""
    return Rule("not_null", column, col(column).isNull())


def positive_value(column: str) -> Rule:
    """Flag rows where ``column`` is zero or negative."""
    return Rule("positive_value", column, col(column) <= 0)


def not_empty_string(column: str) -> Rule:
    """Flag rows where ``column`` is empty or contains only spaces."""
    return Rule("not_empty_string", column, is_blank(column))


def date_in_past(
    column: str, today: date, read: Callable[[str], Column] = day_of
) -> Rule:
    """Flag rows dated after ``today``. For a string column, pass its date parser as ``read``."""
    return Rule("date_in_past", column, read(column) > lit(today))


def in_range(
    column: str, low: Any, high: Any, name: str = "in_range", severity: str = WARN
) -> Rule:
    """Flag rows where ``column`` is below ``low`` or above ``high``."""
    return Rule(name, column, ~col(column).between(low, high), severity)


def _value_counts(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("n_records"))


def unique(column: str, within: Sequence[str] = ()) -> Rule:
    """Flag duplicate values in each ``within`` group, with their row counts in ``n_records``."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        non_null_df = df.where(col(column).isNotNull())
        return _value_counts(non_null_df, *within, column).where("n_records > 1")

    return Rule("unique", column, find_duplicates)


def accepted_values(column: str, values: Sequence[Any]) -> Rule:
    """Flag distinct values not in ``values``, with their row counts in ``n_records``."""
    is_invalid = col(column).isNotNull() & ~col(column).isin(list(values))
    return Rule(
        "accepted_values",
        column,
        lambda df: _value_counts(df.where(is_invalid), column),
    )


def _parent_keys(
    column: str, parent_df: DataFrame, parent_column: str | None
) -> DataFrame:
    return parent_df.select(col(parent_column or column).alias(column)).distinct()


def referential_integrity(
    column: str, parent_df: DataFrame, parent_column: str | None = None
) -> Rule:
    """Flag distinct foreign key values that have no match in ``parent_df``."""

    def find_orphan_keys(df: DataFrame) -> DataFrame:
        keys_df = df.select(column).where(col(column).isNotNull()).distinct()
        return join_on_keys(
            keys_df,
            _parent_keys(column, parent_df, parent_column),
            [column],
            "left_anti",
        )

    return Rule("referential_integrity", column, find_orphan_keys)


def relationships(
    column: str, parent_df: DataFrame, parent_column: str | None = None
) -> Rule:
    """Flag rows whose foreign key has no match in ``parent_df``."""

    def find_orphan_rows(df: DataFrame) -> DataFrame:
        non_null_df = df.where(col(column).isNotNull())
        return salted_join(
            non_null_df,
            _parent_keys(column, parent_df, parent_column),
            [column],
            "left_anti",
        )

    return Rule("relationships", column, find_orphan_rows)


def row_count_minimum(min_count: int) -> Rule:
    """Flag a table with fewer than ``min_count`` rows as one failure, with its count in ``n_records``."""

    def check_row_count(df: DataFrame) -> DataFrame:
        return row_count(df).where(col("cnt") < min_count).toDF("n_records")

    return Rule("row_count_minimum", None, check_row_count)


def check_minimum_counts(counts_df: DataFrame, *, abort: bool = False) -> DataFrame:
    """Add a ``passed`` column to a DataFrame of ``table_name``, ``cnt`` and ``min_count``.

    If ``abort`` is set, a count below the minimum raises ``QualityError`` with the table name and
    the actual and required counts.
    """
    checked_df = counts_df.withColumn("passed", col("cnt") >= col("min_count"))
    if abort and (failure := checked_df.where(~col("passed")).first()):
        raise QualityError(
            f"{failure.table_name} holds {failure.cnt} rows where {failure.min_count} are required"
        )
    return checked_df


def assert_row_count(df: DataFrame, table_name: str, min_count: int) -> None:
    """Raise ``QualityError`` if the table has fewer than ``min_count`` rows."""
    literal_columns = {"table_name": lit(table_name), "min_count": lit(min_count)}
    check_minimum_counts(row_count(df).withColumns(literal_columns), abort=True)
