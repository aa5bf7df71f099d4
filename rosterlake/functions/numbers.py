"""Column expressions for monetary amounts, ratios and percentages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from rosterlake.functions.columns import ColumnOrName, as_column


def cents_to_dollars(cents: ColumnOrName, scale: int = 2) -> Column:
    """Convert cents to exact decimal dollars, rounding half away from zero to ``scale`` places."""
    dollars = as_column(cents).cast("decimal(32,4)") * lit(Decimal("0.01"))
    return F.round(dollars, scale).cast(f"decimal(28,{max(scale, 0)})")


def sum_cents(cents: ColumnOrName) -> Column:
    """Sum integer cents as decimals to avoid 64-bit overflow, treating nulls as zero."""
    return coalesce(F.sum(as_column(cents).cast("decimal(22,0)")), lit(0))


def safe_divide(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    default: float | None = 0,
    *,
    integer: bool = False,
) -> Column:
    """Divide two columns, returning ``default`` where the denominator is zero or null.

    A null numerator with a valid denominator yields null. ``integer`` truncates towards zero.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    if integer:
        quotient = call_function("div", numerator, denominator)
    else:
        quotient = numerator.cast("double") / denominator.cast("double")
    return when(denominator != 0, quotient).otherwise(lit(default))


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage (0-100) of ``total``, or null if ``total`` is 0.

    The result is rounded half up to two decimal places.
    """
    ratio = try_divide(as_column(part).cast("decimal(19,0)"), as_column(total))
    return (F.round(ratio, 4) * 100).cast("decimal(5,2)")
