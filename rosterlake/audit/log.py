"""Audit log that records a start event and an outcome event for every table build."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterlake.context import Run
from rosterlake.functions.keys import strict_hash
from rosterlake.operators.incremental import append_unseen, delete_insert_into
from rosterlake.session import materialize, run_concurrently
from rosterlake.sources.literals import inline_rows
from rosterlake.sources.tables import PersistentTable

# Event types and the status logged for each.
INIT, MODEL_START, MODEL_END, ERROR = EVENT_TYPES = (
    "INIT",
    "MODEL_START",
    "MODEL_END",
    "ERROR",
)
STATUS_BY_EVENT_TYPE = {
    INIT: "SUCCESS",
    MODEL_START: "RUNNING",
    MODEL_END: "SUCCESS",
    ERROR: "FAILED",
}
AUDIT_DISABLED_TARGET = "ci"

_EVENT_FIELDS = {
    "event_type": "string",
    "model_name": "string",
    "schema_name": "string",
    "invocation_id": "string",
    "event_timestamp": "timestamp_ntz",
    "status": "string",
    "row_count": "bigint",
    "execution_time_ms": "bigint",
    "run_started_at": "timestamp_ntz",
}
_EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _EVENT_FIELDS.items()
)
EVENT_COLUMNS = tuple(_EVENT_FIELDS)


def _create_event(
    run: Run,
    event_type: str,
    model: str,
    row_count: int | None = None,
    duration_ms: int | None = None,
) -> tuple:
    """Create an event tuple timestamped with the run's current time."""
    key_fields = (event_type, model, run.schema_name, run.invocation_id)
    return (
        *key_fields,
        run.now(),
        STATUS_BY_EVENT_TYPE[event_type],
        row_count,
        duration_ms,
        run.started_at,
    )


def to_log_rows(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Project events to the audit log schema, adding ``log_id`` and ``created_at``.

    ``log_id`` is null if any of the columns it hashes is null.
    """
    log_id = strict_hash("event_type", "model_name", "invocation_id", "event_timestamp")
    return events.select(
        log_id.alias("log_id"),
        *EVENT_COLUMNS,
        col("event_timestamp").alias("created_at"),
        *extra_cols,
    )


class AuditLog:
    """Audit log backed by a persistent table. Runs with the ``ci`` target are not logged."""

    def __init__(self, table: PersistentTable) -> None:
        self.table = table

    def create(self, run: Run) -> None:
        """Initialize the log with an ``INIT`` event if it does not exist."""
        self.table.recover()
        if not self.table.exists():
            self._append(run, [_create_event(run, INIT, "audit_log", 0, 0)])

    def around(
        self, run: Run, builds: Mapping[str, Callable[[], int]]
    ) -> dict[str, int]:
        """Run builds concurrently with audit logging and return their row counts by name.

        Each build returns its table's row count, which is recorded in its end event. Start events are
        written before any build begins; end and error events are written after all builds finish.
        """
        outcome_events = []

        def run_build(name: str) -> int:
            started_at = run.now()
            try:
                row_count = builds[name]()
            except Exception:
                outcome_events.append(_create_event(run, ERROR, name))
                raise
            duration_ms = (run.now() - started_at) // timedelta(milliseconds=1)
            outcome_events.append(
                _create_event(run, MODEL_END, name, row_count, duration_ms)
            )
            return row_count

        self._append(run, [_create_event(run, MODEL_START, name) for name in builds])
        try:
            row_counts = run_concurrently(
                self.table.spark, *[partial(run_build, name) for name in builds]
            )
        finally:
            self._append(run, outcome_events)
        return dict(zip(builds, row_counts))

    def read(self) -> DataFrame:
        """Return the logged events, or an empty DataFrame if the log does not exist."""
        if self.table.exists():
            return self.table.read()
        return to_log_rows(inline_rows(self.table.spark, [], _EVENT_SCHEMA))

    def has_finished(self, run: Run, model_name: str) -> bool:
        """Return whether this run has logged a ``MODEL_END`` event for the model."""
        end_events = self.read().where(
            (col("invocation_id") == run.invocation_id)
            & (col("model_name") == model_name)
            & (col("event_type") == MODEL_END)
        )
        return not end_events.isEmpty()

    def load(self, events: DataFrame) -> None:
        """Idempotently append externally logged events, skipping duplicates."""
        append_unseen(self.table, to_log_rows(events.distinct()), EVENT_COLUMNS)

    def reload(self, events: DataFrame) -> None:
        """Upsert events by ``log_id`` using delete+insert.

        Identical events are deduplicated, and a null ``log_id`` never matches an existing row. Extra
        columns are permanently added to the log's schema.
        """
        extra_cols = [
            name
            for name in events.columns
            if name not in (*EVENT_COLUMNS, "log_id", "created_at")
        ]
        log_df = materialize(to_log_rows(events.distinct(), *extra_cols))
        delete_insert_into(self.table, log_df, ["log_id"], add_columns=True)

    def _append(self, run: Run, events: list[tuple]) -> None:
        if events and run.target != AUDIT_DISABLED_TARGET:
            events_df = inline_rows(self.table.spark, events, _EVENT_SCHEMA)
            self.table.append(to_log_rows(events_df).coalesce(1), add_columns=True)
