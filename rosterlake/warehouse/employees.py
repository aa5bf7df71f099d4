"""Column definitions, date parsing and deduplication for employee records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from rosterlake.functions.dates import (
    start_of_day,
    parse_day_first_date,
    parse_iso_date,
    parse_iso_timestamp,
)
from rosterlake.operators.dedupe import latest_per_key
from rosterlake.operators.shaping import parse_columns

KEY_COLUMNS = ("employee_id",)
NAME_COLUMNS = ("first_name", "last_name")
ATTRIBUTE_COLUMNS = (*NAME_COLUMNS, "date_of_birth", "hire_date")
COLUMNS = (*KEY_COLUMNS, *ATTRIBUTE_COLUMNS, "record_date")
TIE_BREAK_COLUMN = "source_seq"

DATE_PARSERS = {
    "date_of_birth": parse_day_first_date,
    "hire_date": parse_iso_timestamp,
    "record_date": parse_iso_date,
}


def parse_date_columns(raw: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse the three date columns. Unparseable values become null, or raise an error if ``strict``."""
    return parse_columns(raw, DATE_PARSERS, strict=strict)


def has_valid_id_and_date() -> Column:
    """Whether a raw record can be placed in a history: it has an id and a readable record date."""
    return col("employee_id").isNotNull() & parse_iso_date("record_date").isNotNull()


def unusable(raw: DataFrame) -> DataFrame:
    """Return the invalid raw records to quarantine, with a ``reason`` column."""
    reason = when(col("employee_id").isNull(), "no id").otherwise(
        "no readable record date"
    )
    return raw.where(~has_valid_id_and_date()).withColumn("reason", reason)


def latest(raw: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest raw record per employee and ``extra_keys``, breaking ties by highest ``source_seq``.

    Null or unparseable record dates sort as latest. Records with a null ID are treated as one employee.
    """
    return latest_per_key(
        raw,
        [*KEY_COLUMNS, *extra_keys],
        [parse_iso_date("record_date"), TIE_BREAK_COLUMN],
    )


def build_staging_batch(raw: DataFrame) -> DataFrame:
    """Deduplicate and parse a daily extract into one typed row per employee for staging."""
    return parse_date_columns(latest(raw)).select(*COLUMNS)


def dated(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Prepare valid records for the history operators, deriving ``valid_from`` from the record date."""
    valid_from = start_of_day(parse_iso_date("record_date")).alias("valid_from")
    return raw.where(has_valid_id_and_date()).select(
        *KEY_COLUMNS, *ATTRIBUTE_COLUMNS, TIE_BREAK_COLUMN, *extra_columns, valid_from
    )
