"""Streaming jobs that aggregate and validate pay lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rosterlake.functions.dates import Period
from rosterlake.operators.dedupe import look_up
from rosterlake.operators.incremental import append_deduplicated, apply_batch, merge
from rosterlake.operators.shaping import union_all
from rosterlake.operators.skew import join_on_keys
from rosterlake.session import materialize, run_concurrently
from rosterlake.sources.tables import by_period
from rosterlake.streaming.base import StreamJob
from rosterlake.warehouse.pay import PAYSLIP_KEY, has_payslip_key, payslip_totals


class PayslipTotals(StreamJob):
    """Maintains totals for each payslip's highest revision, even when lines arrive out of order.

    Deduplicated lines are persisted, and only payslips affected by a micro-batch are re-aggregated.
    """

    source = "pay_entries"

    def __init__(
        self, spark: SparkSession, folder: str, period: Period = "month"
    ) -> None:
        super().__init__(spark, folder)
        self.lines = self.table("pay_lines", by_period("pay_date", period))
        self.totals = self.table("payslip_totals", by_period("pay_date", period))
        self.quarantine = self.table("quarantine")

    def store(self, batch: DataFrame, load_id: str) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: self.quarantine.append(
                batch.where(~has_payslip_key()), load_id=load_id
            ),
            lambda: self._restate(batch.where(has_payslip_key()), load_id),
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _restate(self, batch: DataFrame, load_id: str) -> None:
        lines = batch.select("entry_id", *PAYSLIP_KEY, "revision", "amount_cents")
        append_deduplicated(self.lines, lines, "entry_id", load_id=load_id)
        batch_keys = materialize(batch.select(*PAYSLIP_KEY).distinct())
        stored_lines = self.lines.read(self.lines.partitions_of(batch_keys))
        totals = materialize(
            payslip_totals(
                join_on_keys(stored_lines, batch_keys, PAYSLIP_KEY, "left_semi")
            )
        )
        apply_batch(
            self.totals, totals, partial(merge, keys=PAYSLIP_KEY), load_id=load_id
        )


class DepartmentCheck(StreamJob):
    """Routes pay lines to ``accepted``, or to ``quarantine`` if a non-null department ID is unknown."""

    source = "pay_entries"

    def __init__(
        self, spark: SparkSession, folder: str, departments: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.departments = departments
        self.destinations = {
            name: self.table(name) for name in ("accepted", "quarantine")
        }

    def transform(self, stream: DataFrame) -> DataFrame:
        ids = self.departments.select(
            "department_id", lit(True).alias("listed")
        ).distinct()
        department_lookup = materialize(
            look_up(ids, self.departments, "department_id", ["cost_center"])
        )
        is_unmatched = col("department_id").isNotNull() & col("listed").isNull()
        return stream.join(department_lookup, "department_id", "left").select(
            "entry_id",
            "department_id",
            "amount_cents",
            "cost_center",
            when(is_unmatched, "quarantine").otherwise("accepted").alias("destination"),
        )

    def store(self, batch: DataFrame, load_id: str) -> None:
        append_tasks = [
            partial(
                table.append, batch.where(col("destination") == name), load_id=load_id
            )
            for name, table in self.destinations.items()
        ]
        run_concurrently(batch.sparkSession, *append_tasks)

    def result(self) -> DataFrame:
        return union_all(table.read() for table in self.destinations.values())
