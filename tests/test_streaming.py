"""Verify that streaming jobs match a single-batch run across micro-batches, failures and restarts."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rosterlake.session import get_shared_dir
from rosterlake.sources.inputs import SCHEMAS, read_input
from rosterlake.sources.tables import PersistentTable
from rosterlake.streaming.employees import (
    CurrentEmployees,
    EmployeeFact,
    EmployeeHistory,
)
from rosterlake.streaming.monitors import BuildWatch, FreshnessMonitor, QualityMonitor
from rosterlake.streaming.pay import DepartmentCheck, PayslipTotals
from tests.awkward import generate_edge_case_tables, write_table
from tests.support import collect_sorted_rows

FEED_SCHEMA = SCHEMAS["employee_feed"]

OPTIONS_BY_JOB = {
    CurrentEmployees: {},
    EmployeeFact: {},
    EmployeeHistory: {},
    PayslipTotals: {},
    DepartmentCheck: {},
    QualityMonitor: {},
    FreshnessMonitor: {"clock": lambda: datetime(2022, 9, 5, 6)},
    BuildWatch: {},
}


def read_stored_tables(spark, output_dir):
    paths = [path for path in output_dir.iterdir() if not path.name.startswith("_")]
    return {
        path.name: collect_sorted_rows(PersistentTable(spark, path).read())
        for path in paths
    }


def fail_after_first_commit(patch):
    """Simulate a crash after the first table commits the batch, blocking all further commits."""
    commit = PersistentTable._publish
    allowed_commits = iter([True])

    def commit_and_fail(*args):
        if next(allowed_commits, False):
            commit(*args)
        raise InterruptedError("stopped by the test")

    patch.setattr(PersistentTable, "_publish", commit_and_fail)


@pytest.mark.parametrize("kind", OPTIONS_BY_JOB)
def test_micro_batches_with_restarts_match_single_batch(
    spark, awkward_data, tmp_path, monkeypatch, kind
):
    make_job = partial(kind, spark, **OPTIONS_BY_JOB[kind])
    if kind is DepartmentCheck:
        make_job = partial(
            make_job, departments=read_input(spark, awkward_data, "departments")
        )
    rows = generate_edge_case_tables()[kind.source]
    schema = SCHEMAS[kind.source]

    write_table(tmp_path / "all" / "rows.parquet", schema, rows)
    assert not make_job(tmp_path / "at once").drain(tmp_path / "all").isEmpty()

    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "in pieces"
    write_table(input_dir / "0.parquet", schema, rows[0::3])
    make_job(output_dir).drain(input_dir)
    write_table(input_dir / "1.parquet", schema, rows[1::3])
    write_table(input_dir / "2.parquet", schema, rows[2::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by the test"
    ):
        fail_after_first_commit(patch)
        make_job(output_dir).drain(input_dir, files_per_batch=1)
    make_job(output_dir).drain(input_dir, files_per_batch=1)

    assert read_stored_tables(spark, output_dir) == read_stored_tables(
        spark, tmp_path / "at once"
    )


def test_checkpoint_reset_does_not_skip_batches(spark, tmp_path):
    for seq in (1, 2):
        write_table(
            tmp_path / f"inbox{seq}" / "0.parquet",
            FEED_SCHEMA,
            [record(seq, "2022-09-01")],
        )
        result_df = EmployeeFact(spark, tmp_path / "job").drain(
            tmp_path / f"inbox{seq}"
        )
        (tmp_path / "job" / "_checkpoint").rename(tmp_path / f"former checkpoint {seq}")
    assert collect_sorted_rows(result_df, "source_seq") == [(1,), (2,)]


def test_stream_compacts_on_schedule_and_cleans_up_staging_dirs(spark, tmp_path):
    for seq in range(1, 4):
        write_table(
            tmp_path / "inbox" / f"{seq}.parquet",
            FEED_SCHEMA,
            [record(seq, "2022-09-01")],
        )
    initial_staging_dirs = set(Path(get_shared_dir(spark)).glob("stages/*"))
    job = CurrentEmployees(spark, tmp_path / "job")
    job.batches_per_fold = 2
    job.start(tmp_path / "inbox", files_per_batch=1).awaitTermination()
    assert (job.target.read().count(), job.recent.read().count()) == (1, 1)
    assert collect_sorted_rows(job.result(), "source_seq") == [(3,)]
    assert set(Path(get_shared_dir(spark)).glob("stages/*")) == initial_staging_dirs


def test_timed_out_attempt_is_updated_by_end_event_in_next_month(spark, tmp_path):
    started_at = datetime(2022, 5, 31, 23, 30)

    def process_event(event_type, event_time):
        event = (
            "run",
            event_type,
            "fact",
            "live",
            event_time,
            None,
            None,
            None,
            started_at,
        )
        write_table(
            tmp_path / "inbox" / f"{event_type}.parquet",
            SCHEMAS["audit_events"],
            [event],
        )
        outcomes_df = BuildWatch(spark, tmp_path / "watch").drain(tmp_path / "inbox")
        return collect_sorted_rows(outcomes_df, "outcome", "duration_ms")

    assert process_event("MODEL_START", started_at) == [("TIMED_OUT", None)]
    assert process_event("ERROR", datetime(2022, 6, 1, 0, 30)) == [
        ("FAILED", 3_600_000)
    ]
    assert process_event("MODEL_END", datetime(2022, 6, 1, 0, 30)) == [
        ("SUCCESS", 3_600_000)
    ]


@pytest.fixture
def deliver_one_by_one(spark, tmp_path):
    """Provide a helper that restarts a job for each input row and returns the last job instance."""

    def process_rows(job_class, rows, **options):
        for index, row in enumerate(rows):
            write_table(
                tmp_path / "inbox" / f"{index}.parquet",
                SCHEMAS[job_class.source],
                [row],
            )
            job = job_class(spark, tmp_path / "job", **options)
            job.drain(tmp_path / "inbox")
        return job

    return process_rows


def record(seq, record_date):
    """Build a synthetic feed record for employee 1."""
    return (
        seq,
        1,
        "Ada",
        "Moss",
        None,
        None,
        record_date,
        "hub",
        datetime(2022, 9, 3, 12),
    )


def test_older_record_does_not_overwrite_newer_record(deliver_one_by_one):
    rows = [
        record(2, "2022-09-02"),
        record(9, "2022-09-01"),
        record(1, "2022-09-02"),
        record(7, "soon"),
    ]
    job = deliver_one_by_one(CurrentEmployees, rows)
    assert collect_sorted_rows(job.result(), "source_seq") == [(2,)]
    assert collect_sorted_rows(job.quarantine.read(), "source_seq", "reason") == [
        (7, "no readable record date")
    ]


def test_redelivered_record_is_deduplicated(deliver_one_by_one):
    rows = [record(1, "2022-09-01"), record(2, "2022-09-04"), record(1, "2022-09-01")]
    job = deliver_one_by_one(EmployeeFact, rows)
    assert collect_sorted_rows(job.result(), "source_seq", "days_late") == [
        (1, 2),
        (2, -1),
    ]


def test_payslip_totals_include_all_lines_of_latest_revision_when_interleaved(
    deliver_one_by_one,
):
    day = date(2022, 8, 31)
    posted_at = datetime(2022, 9, 1)
    lines = [(2, 1, 150), (1, 0, 9_999), (3, 1, None), (2, 1, 150)]
    rows = [
        (n, 1, 1, day, revision, None, cents, None, None, posted_at)
        for n, revision, cents in lines
    ]
    assert collect_sorted_rows(deliver_one_by_one(PayslipTotals, rows).result()) == [
        (1, day, 1, 2, Decimal("1.50"))
    ]


def test_source_becomes_stale_without_new_batches(deliver_one_by_one):
    clock_times = [datetime(2022, 9, 3, 12)]
    job = deliver_one_by_one(
        FreshnessMonitor, [record(1, "2022-09-03")], clock=lambda: clock_times[-1]
    )
    assert collect_sorted_rows(job.result(), "age_hours", "status") == [(12, "pass")]
    clock_times.append(datetime(2022, 9, 5, 6))
    assert collect_sorted_rows(job.result(), "age_hours", "status") == [(54, "error")]
