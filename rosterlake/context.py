"""Run context: the identifiers and timestamps of a warehouse run."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column

from rosterlake.functions.dates import timestamp_literal

DEFAULT_EXECUTION_DATE = date(2022, 9, 1)
DEFAULT_TARGET = "dev"
SCHEDULED_HOUR = 6


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def scheduled_start(execution_date: date) -> datetime:
    """Return the scheduled UTC start time of the run for ``execution_date``."""
    return datetime(
        execution_date.year, execution_date.month, execution_date.day, SCHEDULED_HOUR
    )


@dataclass(frozen=True)
class Run:
    """Execution context shared by the jobs in a run.

    Plans use this context's timestamp instead of ``current_timestamp()``, so a retried task or a
    restarted run writes the same values as the first attempt. Runs that load the same batch share a
    ``load_id``, so each table applies the batch only once.
    """

    execution_date: date
    started_at: datetime
    invocation_id: str
    load_id: str
    schema_name: str = DEFAULT_TARGET
    target: str = DEFAULT_TARGET
    full_refresh: bool = False
    _created: float = field(
        default_factory=time.monotonic, init=False, repr=False, compare=False
    )

    @classmethod
    def for_date(
        cls,
        execution_date: date = DEFAULT_EXECUTION_DATE,
        *,
        started_at: datetime | None = None,
        invocation_id: str | None = None,
        schema_name: str | None = None,
        target: str = DEFAULT_TARGET,
        full_refresh: bool = False,
    ) -> Run:
        """Create the scheduled run for a date. ``schema_name`` defaults to ``target``.

        The default id is deterministic, so restarting a run with the same arguments resumes it.
        Pass a new ``invocation_id`` to reload a date.
        """
        schema_name = schema_name or target
        run_key = f"{schema_name}/{target}/{execution_date}/{'full' if full_refresh else 'daily'}"
        run_id = invocation_id or str(uuid.uuid5(uuid.NAMESPACE_OID, run_key))
        started_at = started_at or scheduled_start(execution_date)
        return cls(
            execution_date,
            started_at,
            run_id,
            run_id,
            schema_name,
            target,
            full_refresh,
        )

    @property
    def clock(self) -> Column:
        """The run's start time as a literal column."""
        return timestamp_literal(self.started_at)

    def now(self) -> datetime:
        """Return the run's start time plus its elapsed time."""
        return self.started_at + timedelta(seconds=time.monotonic() - self._created)
