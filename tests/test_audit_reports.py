"""Tests for audit reports, using synthetic events and hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from rosterlake.audit import reports
from rosterlake.audit.log import ERROR, MODEL_END, MODEL_START
from rosterlake.sources.inputs import SCHEMAS
from tests.support import collect_sorted_rows

START_TIME = datetime(2022, 9, 1, 6)
SECONDS_PER_DAY = 86_400


@pytest.fixture
def events(frame):
    """Build one table's audit events from (invocation ID, type, seconds since START_TIME, row count)."""

    def make_events(*cases):
        rows = [
            (
                invocation_id,
                event_type,
                "fact",
                "live",
                START_TIME + timedelta(seconds=seconds),
                None,
                row_count,
                None,
                START_TIME,
            )
            for invocation_id, event_type, seconds, row_count in cases
        ]
        return frame(rows, SCHEMAS["audit_events"])

    return make_events


def test_run_duration_includes_retries_and_is_never_negative(events):
    events_df = events(
        *[("retried", MODEL_START, 0, None)] * 2,
        ("retried", ERROR, 10, None),
        ("retried", MODEL_START, 20, None),
        ("retried", MODEL_END, 3600.001, 7),
        ("reversed", MODEL_START, 5, None),
        ("reversed", ERROR, 4, None),
        ("unfinished", MODEL_START, 0, None),
    )
    columns = ("invocation_id", "attempts", "status", "duration_ms", "sla_breached")
    assert collect_sorted_rows(reports.build_run_summary(events_df), *columns) == [
        ("retried", 2, "SUCCESS", 3_600_001, True),
        ("reversed", 1, "FAILED", None, False),
        ("unfinished", 1, "RUNNING", None, False),
    ]


def test_outage_ends_at_next_success_even_with_tied_timestamps(events):
    events_df = events(
        ("a", ERROR, 0, None),
        ("b", ERROR, 9.5, None),
        ("b", MODEL_END, 9.5, 1),
        ("c", ERROR, 10, None),
    )
    outages = collect_sorted_rows(
        reports.find_outages(events_df), "errors", "invocations", "outage_seconds"
    )
    assert outages == [(1, 1, None), (2, 2, 9)]


def test_flags_row_count_drift_over_20_percent_from_rolling_median(events):
    events_df = events(
        *[
            ("a", MODEL_END, n, row_count)
            for n, row_count in enumerate([100, 120, 133, 0])
        ]
    )
    drift_df = reports.compute_row_count_drift(events_df, loads=2)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            drift_df, "event_timestamp", "baseline", "drifted"
        )
    ] == [
        (None, False),
        (100.0, False),
        (110.0, True),
        (126.5, True),
    ]


def test_day_with_only_errors_counts_as_missed(events):
    events_df = events(
        ("a", MODEL_END, 0, 1),
        ("b", ERROR, SECONDS_PER_DAY, None),
        ("c", MODEL_END, 3 * SECONDS_PER_DAY, 1),
    )
    gap_start, gap_end = (START_TIME.date() + timedelta(days=n) for n in (1, 2))
    assert collect_sorted_rows(reports.find_missed_days(events_df)) == [
        ("live", "fact", gap_start, gap_end, 2)
    ]
