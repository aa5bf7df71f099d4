"""The data quality gate between the staging and mart layers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, count, lit, struct

from rosterlake.functions.numbers import percentage
from rosterlake.operators.profiling import MAX_NULL_PERCENTAGE, row_count
from rosterlake.quality.rules import ERROR, Rule
from rosterlake.quality.suite import find_failures


def least_complete_column(columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the column with the most nulls, breaking ties alphabetically.

    ``worst_column`` is its name and ``filled`` is its non-null count.
    """
    non_null_counts = [
        struct(count(name).alias("filled"), lit(name).alias("name")) for name in columns
    ]
    least_complete = array_min(array(*non_null_counts))
    return [
        least_complete["name"].alias("worst_column"),
        least_complete["filled"].alias("filled"),
    ]


@dataclass(frozen=True)
class Gate:
    """Validates a table against a minimum row count, a per-column null threshold and error-severity ``rules``."""

    max_null_percentage: float = MAX_NULL_PERCENTAGE
    min_rows: int = 1
    rules: Sequence[Rule] = ()

    def passes(self, total_rows: Column, null_count: Column) -> Column:
        """Check the row count and the highest per-column null count against the thresholds, without rounding."""
        threshold = lit(Decimal(str(self.max_null_percentage)))
        return (total_rows >= self.min_rows) & (
            null_count * 100 <= total_rows * threshold
        )

    def verdict(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Return one row with ``row_count``, the ``worst_column`` and its null metrics, and ``passed``.

        Ties on null count are broken alphabetically by column name.
        """
        counts = df.agg(
            count("*").alias("row_count"), *least_complete_column(columns or df.columns)
        )
        return self.judge(counts, df)

    def judge(self, counts: DataFrame, df: DataFrame) -> DataFrame:
        """Like ``verdict``, but use precomputed ``row_count`` and ``least_complete_column`` aggregates."""
        total_rows = col("row_count")
        null_count = total_rows - col("filled")
        passed = self.passes(total_rows, null_count)
        if blocking_rules := [rule for rule in self.rules if rule.severity == ERROR]:
            passed &= row_count(find_failures(df, blocking_rules)).scalar() == 0
        return counts.select(
            total_rows,
            "worst_column",
            null_count.alias("null_count"),
            percentage(null_count, total_rows).alias("null_percentage"),
            passed.alias("passed"),
        )
