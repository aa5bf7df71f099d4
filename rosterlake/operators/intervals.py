"""Operators on half-open date intervals, ``[start_date, end_date)``. A null end means open-ended."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_remove,
    array_union,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    last_day,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from rosterlake.functions.columns import all_not_null, is_true
from rosterlake.functions.dates import day_of, month_index
from rosterlake.operators.dedupe import latest_per_key
from rosterlake.operators.history import version_window
from rosterlake.operators.ordered import add_running_aggregates
from rosterlake.operators.skew import salted_join

_VERSIONS_PER_BLOCK = 64


def _ends_after(end: Column, day: Column) -> Column:
    return end.isNull() | (end > day)


def _is_non_empty_interval() -> Column:
    return _ends_after(col("end_date"), col("start_date"))


def _reach() -> Column:
    """Return a sort key for the interval's end that orders open-ended intervals last."""
    return struct(col("end_date").isNull().alias("open"), col("end_date").alias("end"))


def get_active_intervals(
    intervals: DataFrame, keys: Sequence[str], tie_breaker: str, as_of: date
) -> DataFrame:
    """Return each key's interval active on ``as_of``, preferring the latest start, then ``tie_breaker``."""
    is_active = (col("start_date") <= lit(as_of)) & _ends_after(
        col("end_date"), lit(as_of)
    )
    return latest_per_key(intervals.where(is_active), keys, ["start_date", tie_breaker])


def find_interval_issues(
    intervals: DataFrame, keys: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Return intervals that are ``empty``, ``overlap`` an earlier one for their key or follow a ``gap``.

    ``covered_until`` is the latest end among the earlier intervals, or null if any is open-ended.
    """
    start = col("start_date")
    with_coverage = add_running_aggregates(
        intervals.where(_is_non_empty_interval()),
        keys,
        [start, tie_breaker],
        _reach=(F.max, _reach()),
    )
    max_end = col("_reach.end")
    problem = when(col("_reach.open") | (max_end > start), "overlap").when(
        max_end < start, "gap"
    )
    flagged = with_coverage.select(
        *intervals.columns, max_end.alias("covered_until"), problem.alias("problem")
    )
    empty = intervals.where(~_is_non_empty_interval()).withColumn(
        "problem", lit("empty")
    )
    return flagged.where(col("problem").isNotNull()).unionByName(
        empty, allowMissingColumns=True
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals, numbering the results from 1 in ``spell``.

    Empty intervals are ignored. Intervals are first aggregated to one row per key and start date, so
    the size of a key's window is bounded by the number of distinct dates.
    """
    start = col("start_date")
    max_end = col("_before.end")
    window = Window.partitionBy(*keys).orderBy(start)
    is_new_spell = col("_before").isNull() | (~col("_before.open") & (max_end < start))
    return (
        intervals.where(_is_non_empty_interval())
        .groupBy(*keys, start)
        .agg(F.max(_reach()).alias("_reach"))
        .withColumn(
            "_before",
            F.max("_reach").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("spell", count_if(is_new_spell).over(window))
        .groupBy(*keys, "spell")
        .agg(F.min(start).alias("start_date"), F.max("_reach")["end"].alias("end_date"))
    )


def find_facts_outside_intervals(
    facts: DataFrame, intervals: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return facts dated outside every interval of their key, skipping those with a null key or date.

    ``covered_until`` is the latest end among the key's earlier intervals, or null if there are none.
    """
    starts = intervals.where(_is_non_empty_interval()).select(
        *keys, col("start_date").alias(date_col), _reach().alias("_span")
    )
    timeline = facts.where(all_not_null([*keys, date_col])).unionByName(
        starts, allowMissingColumns=True
    )
    is_fact = col("_span").isNull()
    max_end = col("_reach.end")
    is_covered = is_true(col("_reach.open") | (max_end > col(date_col)))
    return (
        add_running_aggregates(
            timeline, keys, [date_col, is_fact], _reach=(F.max, "_span")
        )
        .where(is_fact & ~is_covered)
        .select(*facts.columns, max_end.alias("covered_until"))
    )


def align_with_history(
    intervals: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each interval to its key's overlapping versions, adding ``period_from`` and ``period_to``.

    Consecutive versions are grouped into small blocks, and only blocks that overlap an interval are
    exploded. This avoids comparing every pair for a key with many intervals and many versions.
    """
    start = col("start_date")
    end = col("end_date")
    value_cols = [name for name in history.columns if name not in keys]
    block_id = floor(row_number().over(version_window(keys)) / _VERSIONS_PER_BLOCK)
    blocks = (
        history.withColumn("_block", block_id)
        .groupBy(*keys, "_block")
        .agg(
            F.min("valid_from").alias("_from"),
            max_by("valid_to", "valid_from").alias("_to"),
            collect_list(struct(*value_cols)).alias("_versions"),
        )
    )

    def overlaps(from_col: str, to_col: str) -> Column:
        return _ends_after(end, day_of(from_col)) & _ends_after(day_of(to_col), start)

    return (
        salted_join(
            intervals.where(_is_non_empty_interval()),
            blocks,
            keys,
            fan_out=_VERSIONS_PER_BLOCK,
        )
        .where(overlaps("_from", "_to"))
        .select(*intervals.columns, inline("_versions"))
        .where(overlaps("valid_from", "valid_to"))
        .withColumn("period_from", greatest(start, day_of("valid_from")))
        .withColumn("period_to", least(end, day_of("valid_to")))
    )


def compute_month_end_headcount(
    intervals: DataFrame,
    key: str,
    group_col: str,
    tie_breaker: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the ``headcount``, ``entered`` and ``exited`` key counts per ``month_end`` and group.

    Covers the months of ``start_date`` through ``end_date``. A key belongs to the group of its active
    interval at month end (see ``get_active_intervals``). Headcount is a running sum of transitions
    between groups, which avoids exploding each key into one row per month.
    """
    num_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    transitions = _monthly_transitions(
        intervals, key, group_col, tie_breaker, start_date, num_months
    )
    totals = transitions.groupBy(group_col, "_month").agg(
        count_if("_enters").alias("entered"), count_if(~col("_enters")).alias("exited")
    )
    window = Window.partitionBy(group_col).orderBy("_month")
    headcounts = totals.withColumns(
        {
            "headcount": F.sum(col("entered") - col("exited")).over(window),
            "_next_move": lead("_month", 1, num_months).over(window),
        }
    )
    is_transition_month = col("_each") == col("_month")
    return (
        headcounts.withColumn(
            "_each", explode(sequence("_month", col("_next_move") - 1))
        )
        .where(col("_each") >= 0)
        .select(
            last_day(add_months(lit(start_date), col("_each"))).alias("month_end"),
            group_col,
            "headcount",
            *[
                when(is_transition_month, col(name)).otherwise(0).alias(name)
                for name in ("entered", "exited")
            ],
        )
        .where((col("headcount") > 0) | (col("exited") > 0))
    )


def _monthly_transitions(
    intervals: DataFrame,
    key: str,
    group_col: str,
    tie_breaker: str,
    start_date: date,
    num_months: int,
) -> DataFrame:
    """Return group entries and exits by month offset from ``start_date``; -1 is the preceding month."""

    def month_offset(date_col: str) -> Column:
        return month_index(date_col) - month_index(lit(start_date))

    clipped = intervals.select(
        key,
        greatest(month_offset("start_date"), lit(-1)).alias("since"),
        least(month_offset("end_date"), lit(num_months)).alias("until"),
        struct("start_date", tie_breaker, struct(group_col).alias("place")).alias(
            "claim"
        ),
    ).where(col("since") < col("until"))
    # Keep one interval per month range so that the report length bounds each key's array size.
    deduplicated = latest_per_key(clipped, [key, "since", "until"], ["claim"])
    ranked_intervals = sort_array(
        collect_list(struct("claim", "since", "until")), asc=False
    )
    per_key = deduplicated.groupBy(key).agg(ranked_intervals.alias("_claims"))

    def get_active_group(month: Column) -> Column:
        active = F.filter(
            "_claims", lambda c: (c["since"] <= month) & (month < c["until"])
        )
        return get(active, 0)["claim"]["place"]

    boundary_months = array_union("_claims.since", "_claims.until")
    transitions = transform(
        array_remove(boundary_months, num_months),
        lambda m: struct(
            m.alias("_month"),
            get_active_group(m - 1).alias("old"),
            get_active_group(m).alias("new"),
        ),
    )
    return (
        per_key.select(inline(transitions))
        .where(~col("old").eqNullSafe(col("new")))
        .select("_month", posexplode(array("old", "new")))
        .where(col("col").isNotNull())
        .select("_month", (col("pos") == 1).alias("_enters"), "col.*")
    )
