"""String expressions for names, label lookups and blank checks."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, nullif, trim, when

from rosterlake.functions.columns import ColumnOrName, as_column


def full_name(
    first_name: ColumnOrName = "first_name", last_name: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def is_blank(column: ColumnOrName) -> Column:
    """Return true for empty or space-only strings. Tabs and non-breaking spaces do not count as blank."""
    return trim(column) == ""


def lookup_label(code: ColumnOrName, labels: Mapping[Any, Any]) -> Column:
    """Map a code to its label, returning null for unmapped codes."""
    code = as_column(code)
    return coalesce(*[when(code == value, label) for value, label in labels.items()])


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or null if none is true."""
    names = concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
    return nullif(names, lit(""))
