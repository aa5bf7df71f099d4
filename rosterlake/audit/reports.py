"""Audit log reports on build durations, failures, outages and row count drift.

A *build* is identified by its invocation, schema and model. Identical events are deduplicated, and
events with a null model name or an unrelated event type are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    when,
)

from rosterlake.audit.log import ERROR, MODEL_END, MODEL_START
from rosterlake.functions.columns import is_true
from rosterlake.functions.dates import (
    day_of,
    start_of_month,
    millis_between,
    seconds_between,
)
from rosterlake.operators.ordered import as_of_join, add_preceding_values
from rosterlake.operators.quantiles import exact_quantiles
from rosterlake.session import materialize

DEFAULT_SLA = timedelta(hours=1)
TABLE_KEYS = ("schema_name", "model_name")
BUILD_KEYS = ("invocation_id", *TABLE_KEYS)


def filter_model_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types that have a non-null ``model_name``."""
    return events.where(
        col("model_name").isNotNull() & col("event_type").isin(*event_types)
    )


def _when_event_type(event_type: str, column: str) -> Column:
    return when(col("event_type") == event_type, col(column))


def _duration_until(end_col: str) -> Column:
    return when(
        col(end_col) >= col("started_at"), millis_between("started_at", end_col)
    )


def _exceeds_sla(sla: timedelta) -> Column:
    return is_true(col("duration_ms") > sla // timedelta(milliseconds=1))


def builds(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per build with event counts, timestamps and the row count.

    ``duration_ms`` spans the first start to the last end, and is null if the end precedes the start.
    """
    return (
        filter_model_events(events, MODEL_START, MODEL_END, ERROR)
        .distinct()
        .groupBy(*BUILD_KEYS)
        .agg(
            count(_when_event_type(MODEL_START, "event_type")).alias("starts"),
            count(_when_event_type(MODEL_END, "event_type")).alias("ends"),
            count(_when_event_type(ERROR, "event_type")).alias("errors"),
            F.min(_when_event_type(MODEL_START, "event_timestamp")).alias("started_at"),
            F.max(_when_event_type(MODEL_END, "event_timestamp")).alias("last_end_at"),
            F.max(_when_event_type(ERROR, "event_timestamp")).alias("last_error_at"),
            F.max(_when_event_type(MODEL_END, "row_count")).alias("row_count"),
        )
        .withColumn("duration_ms", _duration_until("last_end_at"))
    )


def build_run_summary(events: DataFrame, sla: timedelta = DEFAULT_SLA) -> DataFrame:
    """Summarize each build's attempts, status and duration including retries, and flag SLA breaches."""
    status = when(col("ends") > 0, "SUCCESS").when(col("errors") > 0, "FAILED")
    return (
        builds(events)
        .withColumn("ended_at", greatest("last_end_at", "last_error_at"))
        .withColumn("duration_ms", _duration_until("ended_at"))
        .select(
            *BUILD_KEYS,
            col("starts").alias("attempts"),
            "started_at",
            "ended_at",
            status.otherwise("RUNNING").alias("status"),
            "duration_ms",
            "row_count",
            _exceeds_sla(sla).alias("sla_breached"),
        )
    )


def build_sla_report(events: DataFrame, sla: timedelta = DEFAULT_SLA) -> DataFrame:
    """Report build counts by outcome and exact duration percentiles per model and start month."""
    group_cols = ["model_name", "month"]
    started_builds = materialize(
        builds(events)
        .where("starts > 0")
        .withColumn("month", start_of_month("started_at"))
        .select(*group_cols, "starts", "ends", "errors", "duration_ms")
    )
    counts = started_builds.groupBy(*group_cols).agg(
        count("*").alias("builds"),
        count_if(col("ends") > 0).alias("succeeded"),
        count_if((col("ends") == 0) & (col("errors") > 0)).alias("failed"),
        count_if(col("starts") > 1).alias("retried"),
        count_if(_exceeds_sla(sla)).alias("breaches"),
    )
    percentiles = exact_quantiles(
        started_builds, "duration_ms", {"p50_ms": 0.5, "p95_ms": 0.95}, group_cols
    )
    return counts.join(percentiles.drop("n"), group_cols, "left")


def find_outages(events: DataFrame) -> DataFrame:
    """Find each table's outages: consecutive errors with no successful build between them.

    Errors are grouped by the next ``MODEL_END`` event. On a timestamp tie, the error is ordered before
    the end event.
    """
    errors = (
        filter_model_events(events, ERROR)
        .distinct()
        .select(*TABLE_KEYS, "invocation_id", "event_timestamp")
    )
    ends = filter_model_events(events, MODEL_END).select(
        *TABLE_KEYS, col("event_timestamp").alias("recovered_at")
    )
    return (
        as_of_join(
            errors, ends, TABLE_KEYS, "event_timestamp", "recovered_at", forward=True
        )
        .groupBy(*TABLE_KEYS, "recovered_at")
        .agg(
            F.min("event_timestamp").alias("first_error_at"),
            F.max("event_timestamp").alias("last_error_at"),
            count("*").alias("errors"),
            count_distinct("invocation_id").alias("invocations"),
        )
        .select(
            *TABLE_KEYS,
            "first_error_at",
            "last_error_at",
            "errors",
            "invocations",
            "recovered_at",
            seconds_between("first_error_at", "recovered_at").alias("outage_seconds"),
        )
    )


def find_missed_days(events: DataFrame) -> DataFrame:
    """Find the date ranges in which each table had no successful build.

    A table is expected to build daily from its first logged attempt through the last date in the log,
    so this also covers tables that failed initially, are still failing or never succeeded.
    """
    event_date = day_of("event_timestamp")
    day_before = col("day_before")
    end_date_exclusive = date_add(events.agg(F.max(event_date)).scalar(), 1)
    success_dates = sort_array(
        collect_set(when(col("event_type") == MODEL_END, event_date))
    )
    dates_by_table = (
        filter_model_events(events, MODEL_START, MODEL_END, ERROR)
        .groupBy(*TABLE_KEYS)
        .agg(
            success_dates.alias("built"),
            date_sub(F.min(event_date), 1).alias("before_the_first"),
        )
    )
    gap_bounds = arrays_zip(
        array_prepend("built", col("before_the_first")),
        array_append("built", end_date_exclusive),
    )
    return (
        dates_by_table.select(*TABLE_KEYS, gap_bounds.alias("bounds"))
        .select(*TABLE_KEYS, inline("bounds").alias("day_before", "day_after"))
        .select(
            *TABLE_KEYS,
            date_add(day_before, 1).alias("first_missed"),
            date_sub("day_after", 1).alias("last_missed"),
            (datediff("day_after", day_before) - 1).alias("days"),
        )
        .where("days > 0")
    )


def compute_row_count_drift(
    events: DataFrame, loads: int = 7, max_drift_pct: int = 20
) -> DataFrame:
    """Compare each load's row count with the rolling median of the table's previous ``loads`` loads."""
    order_cols = ["event_timestamp", "invocation_id", "row_count"]
    end_events = filter_model_events(events, MODEL_END).where(
        col("row_count").isNotNull()
    )
    recent_counts = add_preceding_values(
        end_events.select(*TABLE_KEYS, *order_cols).distinct(),
        TABLE_KEYS,
        order_cols,
        "row_count",
        loads,
        "_recent",
    ).withColumn("_recent", sort_array("_recent"))

    def get_middle_value(offset: int) -> Column:
        index = ((size("_recent") - offset) / 2).cast("int")
        return get("_recent", index).cast("double")

    exceeds_threshold = F.abs("row_diff") * 100 > col("baseline") * max_drift_pct
    return (
        recent_counts.select(
            *TABLE_KEYS,
            *order_cols,
            ((get_middle_value(1) + get_middle_value(0)) / 2).alias("baseline"),
        )
        .withColumn("row_diff", col("row_count") - col("baseline"))
        .withColumn("drifted", is_true(exceeds_threshold))
    )


def attempt_outcomes(
    events: DataFrame,
    timeout: timedelta = DEFAULT_SLA,
    keys: Sequence[str] = BUILD_KEYS,
) -> DataFrame:
    """Match each distinct start event to the next end or error event within ``timeout``, if any.

    ``outcome`` is ``SUCCESS``, ``FAILED`` or ``TIMED_OUT``. On a timestamp tie, an end event takes
    precedence over an error.
    """
    event_time = col("event_timestamp")
    start_events = filter_model_events(events, MODEL_START).select(
        *keys, event_time.alias("started_at")
    )
    outcome_events = filter_model_events(events, MODEL_END, ERROR).select(
        *keys,
        event_time.alias("ended_at"),
        (col("event_type") == ERROR).alias("failed"),
    )
    within_timeout = is_true(col("ended_at") <= col("started_at") + lit(timeout))
    outcome = (
        when(~within_timeout, "TIMED_OUT")
        .when(col("failed"), "FAILED")
        .otherwise("SUCCESS")
    )
    return (
        as_of_join(
            start_events, outcome_events, keys, "started_at", "ended_at", forward=True
        )
        .distinct()
        .select(
            *keys,
            "started_at",
            when(within_timeout, col("ended_at")).alias("ended_at"),
            when(within_timeout, _duration_until("ended_at")).alias("duration_ms"),
            outcome.alias("outcome"),
        )
    )
