"""Hash keys that are reproducible across query engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, md5

from rosterlake.functions.columns import ColumnOrName, as_column


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the columns cast to strings and joined with ``|``. Never null.

    Nulls are treated as empty strings and the delimiter is not escaped, so ``("a|", "b")`` and
    ``("a", "|b")`` collide. Avoid floating-point columns, whose string form varies between engines.
    """
    parts = [coalesce(as_column(column).cast("string"), lit("")) for column in columns]
    return md5(concat_ws("|", *parts))


def strict_hash(*columns: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the columns concatenated as strings, or null if any is null.

    No delimiter is inserted between values.
    """
    return md5(concat(*[as_column(column).cast("string") for column in columns]))
