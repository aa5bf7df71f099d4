"""Source freshness checks and late-arriving record metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, floor, lit, when

from rosterlake.functions.columns import ColumnOrName, all_not_null, as_column
from rosterlake.functions.dates import exact_seconds_between
from rosterlake.operators.dedupe import latest_per_key


def latest_record_timestamp(timestamp: ColumnOrName) -> Column:
    """Return the ``newest_record_at`` aggregate expression used to check source freshness."""
    return F.max(timestamp).cast("timestamp_ntz").alias("newest_record_at")


@dataclass(frozen=True)
class FreshnessThresholds:
    """Warning and error thresholds for the age of a source's latest record."""

    warn_after: timedelta = timedelta(hours=24)
    error_after: timedelta = timedelta(hours=48)

    def grade(self, sources: DataFrame, checked_at: Column) -> DataFrame:
        """Add ``age_hours`` and ``status`` based on ``newest_record_at``; a null gets status ``error``."""
        age_seconds = exact_seconds_between("newest_record_at", checked_at)
        status = (
            when(
                age_seconds.isNull() | (age_seconds > self.error_after.total_seconds()),
                "error",
            )
            .when(age_seconds > self.warn_after.total_seconds(), "warn")
            .otherwise("pass")
        )
        return sources.withColumns(
            {"age_hours": floor(age_seconds / 3600).cast("bigint"), "status": status}
        )

    def check(
        self,
        df: DataFrame,
        timestamp: ColumnOrName,
        checked_at: Column,
        group_by: Sequence[str] = (),
    ) -> DataFrame:
        """Check each group's freshness using its latest ``timestamp``. ``checked_at`` may vary by group."""
        sources = df.groupBy(*group_by).agg(
            checked_at.alias("checked_at"), latest_record_timestamp(timestamp)
        )
        return self.grade(sources, col("checked_at"))


def classify_arrivals(
    records: DataFrame,
    keys: Sequence[str],
    tiebreaker: str,
    date_column: str,
    received_at: ColumnOrName,
    group_by: Sequence[str],
) -> DataFrame:
    """Count, per group, the distinct records that a same-day incremental load would include or miss.

    A record is ``unusable`` if its key or date is null, and ``late`` or ``early`` if ``received_at`` falls
    on a different day than ``date_column``. Of the rest, the record with the highest ``tiebreaker`` for
    its key and date across all groups is ``on_time``, and the others are ``superseded``. Rows with the
    same ``tiebreaker`` are treated as duplicates of one record.
    """
    delay = when(all_not_null(keys), datediff(as_column(received_at), date_column))
    with_delay = records.withColumn("_delay", delay)
    latest_same_day = latest_per_key(
        with_delay.where("_delay = 0"), [*keys, date_column], [tiebreaker]
    )
    deduplicated = with_delay.select(tiebreaker, *group_by, "_delay").distinct()
    flagged = deduplicated.select(
        *group_by, "_delay", lit(False).alias("_wins")
    ).unionByName(latest_same_day.select(*group_by, "_delay", lit(True).alias("_wins")))
    delay = col("_delay")
    on_time_count = count_if("_wins")
    return flagged.groupBy(*group_by).agg(
        count_if(delay.isNull()).alias("unusable"),
        count_if(delay > 0).alias("late"),
        count_if(delay < 0).alias("early"),
        (count_if((delay == 0) & ~col("_wins")) - on_time_count).alias("superseded"),
        on_time_count.alias("on_time"),
        F.max(when(delay > 0, delay)).alias("max_days_late"),
    )
