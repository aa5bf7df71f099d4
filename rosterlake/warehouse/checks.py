"""Non-blocking warehouse quality checks. They need no extract and do not modify the checked tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from rosterlake.functions.dates import parse_iso_date, timestamp_literal
from rosterlake.quality.freshness import FreshnessThresholds
from rosterlake.quality.suite import run_suite
from rosterlake.sources.literals import inline_rows
from rosterlake.warehouse.rules import build_table_rules
from rosterlake.warehouse.store import RAW, Warehouse


def check_rules(
    warehouse: Warehouse, now: datetime, tables: Collection[str] | None = None
) -> DataFrame:
    """Run the quality rules for ``tables`` (default: all existing tables) and return per-rule results.

    Each rule's stored failures are overwritten. The report is materialized, so later runs do not affect it.
    """
    rules = build_table_rules(now.date())
    if tables is None:
        tables = [name for name in rules if warehouse.table(name).exists()]
    if unknown_tables := set(tables) - set(rules):
        raise ValueError(
            f"No rules are declared for {', '.join(sorted(unknown_tables))}"
        )
    report = run_suite(
        {name: warehouse.read(name) for name in tables}, rules, warehouse.failures
    )
    return inline_rows(warehouse.spark, report.collect(), report.schema)


def check_freshness(
    warehouse: Warehouse,
    now: datetime,
    thresholds: FreshnessThresholds = FreshnessThresholds(),
) -> DataFrame:
    """Return one row with the latest raw record's age and ``status``. No records gives an error status."""
    raw = warehouse.table(RAW)
    records = (
        raw.read()
        if raw.exists()
        else inline_rows(warehouse.spark, [], "record_date string")
    )
    return thresholds.check(
        records, parse_iso_date("record_date"), timestamp_literal(now)
    )
