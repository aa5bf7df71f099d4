"""Streaming jobs for the employee feed. Results are independent of arrival order and batch size."""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from rosterlake.functions.dates import Period, day_of
from rosterlake.functions.text import full_name
from rosterlake.operators.dedupe import latest_per_key
from rosterlake.operators.history import merge_into_history
from rosterlake.operators.incremental import append_deduplicated, apply_batch, merge
from rosterlake.session import materialize_with_count, run_concurrently
from rosterlake.sources.tables import Partitioning, by_period
from rosterlake.streaming.base import StreamJob
from rosterlake.warehouse import employees
from rosterlake.warehouse.employees import (
    ATTRIBUTE_COLUMNS,
    COLUMNS,
    KEY_COLUMNS,
    TIE_BREAK_COLUMN,
)


class _FeedJob(StreamJob):
    """Quarantine records without an ID or a parseable date, and load the rest into ``target``."""

    source = "employee_feed"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        partition_by: Partitioning | None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.target = self.table(name, partition_by)
        self.quarantine = self.table("quarantine")

    @abstractmethod
    def load(self, valid_df: DataFrame, load_id: str) -> None:
        """Load one micro-batch of valid raw records."""

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.quarantine.append(
                employees.unusable(batch_df), load_id=load_id
            ),
            lambda: self.load(
                batch_df.where(employees.has_valid_id_and_date()), load_id
            ),
        )

    def result(self) -> DataFrame:
        return self.target.read()


class CurrentEmployees(_FeedJob):
    """Maintain the latest typed record for each employee. Older records never overwrite newer ones.

    Each batch only appends its latest record per employee to the ``recent`` table, so its cost does not
    grow with the total number of employees. These records appear in ``result`` immediately and are
    upserted into the full table on a fixed schedule.
    """

    _NEWER = ("record_date", TIE_BREAK_COLUMN)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir, "employees_current", None)
        self.recent = self.table("recent")

    def load(self, valid_df: DataFrame, load_id: str) -> None:
        latest_df = employees.parse_date_columns(employees.latest(valid_df)).select(
            *COLUMNS, TIE_BREAK_COLUMN
        )
        self.recent.append(latest_df, load_id=load_id)

    def fold(self) -> None:
        self.recent.recover()
        if self.recent.exists():
            latest_df, row_count = materialize_with_count(self._recent_winners())
            if row_count or not self.target.exists():
                apply_batch(
                    self.target,
                    latest_df,
                    partial(merge, keys=KEY_COLUMNS, newer_by=self._NEWER),
                )
                self.recent.truncate_if_exists()

    def result(self) -> DataFrame:
        if not self.target.exists():
            return self._recent_winners()
        return merge(
            self.target.read(), self._recent_winners(), KEY_COLUMNS, self._NEWER
        )

    def _recent_winners(self) -> DataFrame:
        return latest_per_key(self.recent.read(), KEY_COLUMNS, self._NEWER)


class EmployeeFact(_FeedJob):
    """Append deduplicated records to a fact table, with their arrival delay in ``days_late``.

    Duplicates have the same ``received_at``, so deduplication reads only the matching ``period`` partition.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, period: Period = "month"
    ) -> None:
        super().__init__(
            spark, output_dir, "fact_employee_records", by_period("received_at", period)
        )

    def load(self, valid_df: DataFrame, load_id: str) -> None:
        days_late = datediff(day_of("received_at"), "record_date").alias("days_late")
        fact_df = employees.parse_date_columns(valid_df).select(
            TIE_BREAK_COLUMN, *COLUMNS, "received_at", days_late
        )
        append_deduplicated(self.target, fact_df, TIE_BREAK_COLUMN, load_id=load_id)


class EmployeeHistory(_FeedJob):
    """Maintain SCD Type 2 history. A late-arriving record splits the version in effect on its date.

    Versions are partitioned by the ``period`` of ``valid_to``, so a batch rewrites only the open versions
    and the partitions in which it splits or replaces a version.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, period: Period = "month"
    ) -> None:
        super().__init__(
            spark, output_dir, "employee_history", by_period("valid_to", period)
        )

    def load(self, valid_df: DataFrame, load_id: str) -> None:
        updates_df = employees.dated(valid_df).select(
            *KEY_COLUMNS,
            *ATTRIBUTE_COLUMNS,
            full_name().alias("full_name"),
            TIE_BREAK_COLUMN,
            "valid_from",
        )
        merge_into_history(
            self.target, updates_df, KEY_COLUMNS, TIE_BREAK_COLUMN, load_id=load_id
        )
