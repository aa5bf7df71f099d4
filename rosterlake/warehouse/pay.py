"""Payslips: pay lines grouped by employee and pay date. A higher revision supersedes the entire payslip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rosterlake.functions.columns import all_not_null
from rosterlake.functions.numbers import cents_to_dollars, sum_cents
from rosterlake.operators.dedupe import latest_per_key
from rosterlake.operators.skew import salted_join

PAYSLIP_KEY = ("employee_id", "pay_date")


def has_payslip_key() -> Column:
    """Return a predicate for pay lines with a non-null employee ID and pay date."""
    return all_not_null(PAYSLIP_KEY)


def get_latest_revision_lines(lines: DataFrame) -> DataFrame:
    """Return the deduplicated lines of each payslip's highest revision."""
    lines = lines.where(has_payslip_key())
    revisions = lines.groupBy(*PAYSLIP_KEY).agg(
        F.min("revision").alias("_first"), F.max("revision").alias("_final")
    )
    # Few payslips have multiple revisions, so filtering to those keeps the right side of the join small.
    revised_payslips = revisions.where("_first < _final").drop("_first")
    return (
        salted_join(lines, revised_payslips, PAYSLIP_KEY, "left")
        .where(col("_final").isNull() | (col("revision") == col("_final")))
        .drop("_final")
        .distinct()
    )


def payslip_totals(distinct_lines: DataFrame) -> DataFrame:
    """Return ``line_count`` and ``amount_dollars`` for each payslip's highest ``revision``."""
    revision_totals = distinct_lines.groupBy(*PAYSLIP_KEY, "revision").agg(
        count("*").alias("line_count"),
        cents_to_dollars(sum_cents("amount_cents")).alias("amount_dollars"),
    )
    return latest_per_key(revision_totals, PAYSLIP_KEY, ["revision"])
