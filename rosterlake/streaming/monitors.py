"""Streaming monitors for data quality, source freshness and build duration."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from rosterlake.audit.log import ERROR, MODEL_END, MODEL_START
from rosterlake.audit.reports import (
    BUILD_KEYS,
    DEFAULT_SLA,
    attempt_outcomes,
    filter_model_events,
)
from rosterlake.context import utc_now
from rosterlake.functions.columns import any_of
from rosterlake.functions.dates import (
    Period,
    day_of,
    start_of_day,
    parse_iso_date,
    start_of_period,
    timestamp_literal,
)
from rosterlake.operators.incremental import delete_insert_into
from rosterlake.operators.skew import join_on_keys
from rosterlake.quality.freshness import FreshnessThresholds
from rosterlake.quality.gate import Gate
from rosterlake.quality.rules import not_empty_string, not_null, positive_value
from rosterlake.session import materialize
from rosterlake.sources.tables import by_period
from rosterlake.streaming.base import StreamJob
from rosterlake.warehouse.employees import NAME_COLUMNS

_NULL_COUNTS = {
    "null_ids": "employee_id",
    "null_first_names": "first_name",
    "null_last_names": "last_name",
    "null_record_dates": "record_date",
}


class QualityMonitor(StreamJob):
    """Tracks row-level rule violation counts and the quality gate result per ingestion date."""

    source = "employee_feed"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, gate: Gate = Gate()) -> None:
        super().__init__(spark, folder)
        self.gate = gate
        self.days = self.table("daily_quality")

    def transform(self, stream: DataFrame) -> DataFrame:
        counts = stream.groupBy(day_of("received_at").alias("load_date")).agg(
            count("*").alias("row_count"),
            *[
                count_if(not_null(column).fails).alias(metric)
                for metric, column in _NULL_COUNTS.items()
            ],
            count_if(positive_value("employee_id").fails).alias("non_positive_ids"),
            count_if(
                any_of(not_empty_string(name).fails for name in NAME_COLUMNS)
            ).alias("blank_names"),
        )
        passed = self.gate.passes(col("row_count"), greatest(*_NULL_COUNTS))
        return counts.withColumn("passed", passed)

    def store(self, batch: DataFrame, load_id: str) -> None:
        self.days.replace(batch)

    def result(self) -> DataFrame:
        return self.days.read()


class FreshnessMonitor(StreamJob):
    """Tracks freshness per source system. Each micro-batch checks all known sources, including idle ones."""

    source = "employee_feed"
    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: FreshnessThresholds = FreshnessThresholds(),
        clock: Callable[[], datetime] = utc_now,
    ) -> None:
        super().__init__(spark, folder)
        self.limits = thresholds
        self.clock = clock
        self.senders = self.table("sender_freshness")

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("source_system").agg(
            F.max("received_at").alias("last_received_at"),
            F.max(start_of_day(parse_iso_date("record_date"))).alias(
                "newest_record_at"
            ),
        )

    def store(self, batch: DataFrame, load_id: str) -> None:
        self.senders.replace(self._graded(batch))

    def result(self) -> DataFrame:
        """Return each source's freshness as of now, even if no data has arrived since the last batch."""
        return self._graded(self.senders.read())

    def _graded(self, sources: DataFrame) -> DataFrame:
        return self.limits.grade(sources, timestamp_literal(self.clock()))


class BuildWatch(StreamJob):
    """Tracks build outcomes. An attempt stays ``TIMED_OUT`` until its end or error event arrives.

    Events are partitioned by ``period``. End and error events are also written to the partition for
    their timestamp minus ``limit``, so start events can be matched within a single partition.
    Only builds with new events are recomputed.
    """

    source = "audit_events"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: Period = "month",
        limit: timedelta = DEFAULT_SLA,
    ) -> None:
        if limit > timedelta(days=1):
            raise ValueError("The limit must be at most one day")
        super().__init__(spark, folder)
        self.period = period
        self.limit = limit
        self.events = self.table("build_events", by_period("period", period))
        self.outcomes = self.table("attempt_outcomes", by_period("period", period))

    def transform(self, stream: DataFrame) -> DataFrame:
        event_ts = col("event_timestamp")
        is_start = col("event_type") == MODEL_START
        earliest_start = when(is_start, event_ts).otherwise(event_ts - lit(self.limit))
        periods = array(
            start_of_period(event_ts, self.period),
            start_of_period(earliest_start, self.period),
        )
        return filter_model_events(stream, MODEL_START, MODEL_END, ERROR).select(
            *BUILD_KEYS,
            "event_type",
            event_ts,
            explode(array_distinct(periods)).alias("period"),
        )

    def store(self, batch: DataFrame, load_id: str) -> None:
        self.events.append(batch, load_id=load_id)
        keys = [*BUILD_KEYS, "period"]
        builds = materialize(batch.select(*keys).distinct())
        build_events = join_on_keys(
            self.events.read(self.events.partitions_of(builds)),
            builds,
            keys,
            "left_semi",
        )
        outcomes = materialize(attempt_outcomes(build_events, self.limit, keys))
        delete_insert_into(self.outcomes, outcomes, keys, load_id=load_id)

    def result(self) -> DataFrame:
        return self.outcomes.read().drop("period")
