"""Test jobs on small inputs with duplicates, nulls and ties against hand-calculated results."""

import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from rosterlake.plans import audit, history, incremental, profiles, quality, workforce
from tests.awkward import write_inputs
from tests.support import collect_sorted_rows, watching_writes

MAY, JUNE = date(2022, 5, 1), date(2022, 6, 1)
KILNS = (1, "Kilns", "KI", "K", True)
DEPARTMENTS = [
    KILNS,
    KILNS,
    (2, "Looms", "LO", "L", True),
    (2, "Vats", "VA", "V", True),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables."""
    return lambda job, **tables: job(spark, write_inputs(tmp_path, **tables))


def record(seq, employee_id, dated, received_day, sender="hub", last_name="Moss"):
    """Build a feed row dated on day `dated` of May and received `received_day` days after 30 April."""
    received_at = datetime(2022, 4, 30, 23, 59) + timedelta(days=received_day)
    return (
        seq,
        employee_id,
        "Ada",
        last_name,
        "1-2-1980",
        None,
        f"2022-05-{dated:02}",
        sender,
        received_at,
    )


def make_extract_row(
    seq,
    extract_day,
    employee_id,
    dated=1,
    last_name="Moss",
    born="1-2-1980",
    hired=None,
):
    """Build a row extracted on day `extract_day` of June and dated on day `dated` of May."""
    return (
        seq,
        date(2022, 6, extract_day),
        employee_id,
        "Ada",
        last_name,
        born,
        hired,
        f"2022-05-{dated:02}",
    )


def make_audit_event(run_id, event_type, offset_minutes, model="fact"):
    run_started_at = datetime(2022, 5, 1)
    return (
        run_id,
        event_type,
        model,
        "live",
        run_started_at + timedelta(minutes=offset_minutes),
        None,
        None,
        None,
        run_started_at,
    )


def test_duplicate_record_does_not_push_source_over_quality_threshold(run):
    feed = [record(seq, 1, 1, 1) for seq in range(19)] + [
        record(19, 1, 1, 1, last_name=None)
    ] * 2
    trend_df = run(
        quality.quality_trend_by_source,
        employee_feed=[*feed, record(20, 1, 1, 32, last_name=" ")],
    )
    assert collect_sorted_rows(
        trend_df.where("column_name = 'last_name'").drop("source_system", "column_name")
    ) == [
        (MAY, 20, 1, Decimal("5.00"), False, None),
        (JUNE, 1, 0, Decimal("0.00"), False, Decimal("-5.00")),
    ]


def test_each_record_is_counted_in_one_arrival_category(run):
    feed = [
        *[record(1, 1, 3, 3)] * 2,
        record(2, 1, 3, 3, sender=None),
        *[record(3, 1, 3, 10)] * 2,
        record(4, 1, 3, 2),
        record(5, None, 3, 30),
        record(6, 1, 32, 3),
    ]
    assert collect_sorted_rows(run(quality.late_record_report, employee_feed=feed)) == [
        (None, MAY, 0, 0, 0, 0, 1, None),
        ("hub", MAY, 2, 1, 1, 1, 0, 7),
    ]


def test_scd2_replay_drops_stale_and_same_date_updates(run):
    feed = [
        record(1, 1, 5, 6),
        *[record(2, 1, 5, 6)] * 2,
        record(3, 1, 4, 6),
        record(4, 1, 5, 7, last_name="Fern"),
        record(5, 1, 2, 8),
        record(6, 1, 20, 9),
        record(7, None, 21, 9),
    ]
    history_df = run(history.scd2_daily_replay, employee_feed=feed)
    assert collect_sorted_rows(
        history_df, "source_seq", "captured_on", "valid_from", "valid_to"
    ) == [
        (2, date(2022, 5, 6), datetime(2022, 5, 5), datetime(2022, 5, 20)),
        (6, date(2022, 5, 9), datetime(2022, 5, 20), None),
    ]


def test_pay_cost_rollup_counts_restated_entries_once(run):
    pay_rows = [
        (1, 1, 1, 0, 9_999, None),
        *[(2, 1, 1, 1, 1_050, Decimal(3))] * 2,
        (3, 1, 2, 1, 200, None),
        (4, 2, None, 0, None, None),
        (5, None, 1, 0, 700, Decimal(1)),
    ]
    entries = [
        (
            entry_id,
            employee_id,
            department_id,
            MAY,
            revision,
            None,
            cents,
            hours,
            None,
            datetime(2022, 5, 2),
        )
        for entry_id, employee_id, department_id, revision, cents, hours in pay_rows
    ]
    kilns_metrics = (1, 1, Decimal("10.50"), Decimal(3), 3.5)
    unknown_metrics = (2, 2, Decimal(2), Decimal(0), 0.0)
    assert collect_sorted_rows(
        run(workforce.pay_cost_rollup, pay_entries=entries, departments=DEPARTMENTS)
    ) == [
        ("cost_center", None, None, *unknown_metrics),
        ("cost_center", "K", None, *kilns_metrics),
        ("detail", None, 2022, *unknown_metrics),
        ("detail", "K", 2022, *kilns_metrics),
        (
            "total",
            None,
            None,
            3,
            2,
            Decimal("12.50"),
            Decimal(3),
            pytest.approx(12.5 / 3),
        ),
    ]


def test_sla_report_handles_at_threshold_retried_failed_and_out_of_order_builds(run):
    events = [
        *[make_audit_event("at the limit", "MODEL_START", 0)] * 2,
        make_audit_event("at the limit", "MODEL_END", 60),
        *[
            make_audit_event("retried", event_type, minutes)
            for event_type, minutes in [
                ("MODEL_START", 0),
                ("ERROR", 5),
                ("MODEL_START", 9),
            ]
        ],
        make_audit_event("retried", "MODEL_END", 80),
        *[
            make_audit_event("failed", event_type, 0)
            for event_type in ("MODEL_START", "ERROR", "model_end")
        ],
        *[
            make_audit_event("backwards", event_type, minutes)
            for event_type, minutes in [("MODEL_START", 9), ("MODEL_END", 0)]
        ],
        make_audit_event("never started", "MODEL_END", 0),
        make_audit_event("nameless", "MODEL_START", 0, model=None),
    ]
    assert collect_sorted_rows(run(audit.audit_sla_report, audit_events=events)) == [
        ("fact", MAY, 4, 3, 1, 1, 1, 70 * 60_000, pytest.approx(79 * 60_000)),
    ]


def test_reports_missed_days_before_between_and_after_successful_builds(run):
    event_specs = [
        ("ERROR", 0, "fact"),
        *[("MODEL_END", day, "fact") for day in (2, 3, 5)],
    ]
    event_specs += [
        ("MODEL_START", 7, "never"),
        ("MODEL_END", 9, "new"),
        ("INIT", 0, "audit_log"),
    ]
    events = [
        make_audit_event("run", event_type, 1440 * day, model)
        for event_type, day, model in event_specs * 2
    ]
    assert collect_sorted_rows(
        run(audit.audit_missed_days, audit_events=events).drop("schema_name")
    ) == [
        ("fact", date(2022, 5, 1), date(2022, 5, 2), 2),
        ("fact", date(2022, 5, 5), date(2022, 5, 5), 1),
        ("fact", date(2022, 5, 7), date(2022, 5, 10), 4),
        ("never", date(2022, 5, 8), date(2022, 5, 10), 3),
    ]


def test_directory_breaks_ties_and_keeps_unmatched_employees(run):
    employees = [
        (1, 1, "Old", "2022-05-01"),
        (2, 1, "Moss", "soon"),
        (3, 2, "Lake", None),
        (4, 2, None, None),
    ]
    extracts = [
        (seq, JUNE, employee_id, "Ada", last_name, None, None, record_date)
        for seq, employee_id, last_name, record_date in employees
    ]
    extracts += [(5, JUNE, None, "Ada", "Nobody", None, None, None)]
    extracts += [(6, MAY, 3, "Ada", "Left", None, None, None)]
    assignments = [
        (1, 1, 2, 7, None, 1, MAY, None),
        (2, 1, 1, 7, 3, 1, MAY, None),
        (3, 1, 1, 7, 2, 1, date(2022, 5, 9), JUNE),
        (4, 2, 2, 8, 1, 1, JUNE, None),
    ]
    titles = [(7, "Runner", 1, "Kilnwork", False)] * 2
    directory_df = run(
        workforce.employee_directory,
        employee_extracts=extracts,
        job_assignments=assignments,
        departments=DEPARTMENTS,
        job_titles=titles,
    )
    assert collect_sorted_rows(directory_df) == [
        (1, "Ada Moss", 2, 1, "Kilns", "K", 7, "Runner", 1, 3, None),
        (2, None, 4, 2, None, None, 8, None, None, 1, "Ada Moss"),
    ]


def test_employment_periods_merge_and_leap_day_anniversaries_fall_in_march(run):
    periods = [
        (1, date(2020, 2, 29), date(2020, 6, 1)),
        *[(1, date(2020, 6, 1), date(2021, 3, 1))] * 2,
        (1, date(2021, 3, 1), date(2021, 3, 1)),
        (1, date(2021, 3, 2), None),
        (1, date(2022, 1, 1), date(2022, 2, 1)),
        (2, date(2020, 9, 6), date(2021, 9, 7)),
        (3, date(2022, 9, 6), None),
    ]
    assignments = [
        (i, employee_id, None, None, None, None, start, end)
        for i, (employee_id, start, end) in enumerate(periods)
    ]
    assert collect_sorted_rows(
        run(workforce.hire_cohort_retention, job_assignments=assignments)
    ) == [
        (2020, 0, 2, 0, 2, 1.0),
        (2020, 1, 2, 0, 1, 0.5),
        (2020, 2, 1, 0, 0, 0.0),
        (2021, 0, 1, 1, 1, 1.0),
        (2021, 1, 1, 1, 1, 1.0),
    ]


def test_bitemporal_history_compares_names_known_at_year_end_and_now(run):
    before_cutoff = datetime(2022, 1, 1, 5, 59)
    at_cutoff = datetime(2022, 1, 1, 6)
    rows = [
        *[(1, 1, "Moss", "2021-12-31", before_cutoff)] * 2,
        (2, 1, "moss", "2021-12-31", at_cutoff),
        (3, 2, None, "2021-01-01", before_cutoff),
        (4, 2, None, "2021-06-01", at_cutoff),
        (5, 3, "Lake", "2021-06-01", at_cutoff),
        (6, 4, "Park", "2022-01-01", before_cutoff),
    ]
    feed = [
        (
            seq,
            employee_id,
            "Ada",
            last_name,
            None,
            None,
            record_date,
            "hub",
            received_at,
        )
        for seq, employee_id, last_name, record_date, received_at in rows
    ]
    comparison_df = run(history.history_as_known_at, employee_feed=feed)
    assert collect_sorted_rows(
        comparison_df, "employee_id", "then_source_seq", "now_source_seq", "verdict"
    ) == [
        (1, 1, 2, "restated"),
        (2, 3, 4, "confirmed"),
        (3, None, 5, "unknown_then"),
    ]


def test_captures_changes_between_extracts_with_date_gaps(run):
    extracts = [
        *[
            make_extract_row(1, 1, 1),
            make_extract_row(2, 1, 2),
            make_extract_row(3, 1, None),
        ],
        *[
            make_extract_row(4, 3, 1),
            make_extract_row(5, 3, 1, last_name=None),
            make_extract_row(6, 3, 2, dated=32),
        ],
        *[
            make_extract_row(7, 9, 1, dated=2, last_name=None),
            make_extract_row(8, 9, 2),
            make_extract_row(9, 9, 3),
        ],
    ]
    assert collect_sorted_rows(
        run(history.extract_change_capture, employee_extracts=extracts)
    ) == [
        (date(2022, 6, 3), 1, "changed", "last_name", True),
        (date(2022, 6, 3), 2, "left", None, False),
        (date(2022, 6, 9), 1, "changed", "record_date", False),
        (date(2022, 6, 9), 2, "returned", None, False),
        (date(2022, 6, 9), 3, "joined", None, False),
    ]


def test_null_ids_are_staged_as_one_row(run):
    extracts = [
        make_extract_row(seq, 1, employee_id)
        for seq, employee_id in enumerate([1, 1, None, None])
    ] + [make_extract_row(9, 5, 1)]
    assert collect_sorted_rows(
        run(profiles.compare_row_counts, employee_extracts=extracts)
    ) == [
        (JUNE, 4, 2, 2, None),
        (date(2022, 6, 5), 1, 1, 0, -3),
    ]


def test_feed_extract_reconciliation_compares_parsed_dates(run):
    feed = [
        record(1, 1, 1, 1),
        *[record(2, 2, 1, 1)] * 2,
        record(3, 2, 1, 1, last_name=None),
        record(4, 3, 1, 1),
    ]
    extracts = [
        make_extract_row(1, 2, 1, 2, born="01-02-1980"),
        make_extract_row(2, 2, 2, born="?"),
        make_extract_row(3, 2, 4),
    ]
    extracts.append(make_extract_row(4, 1, 3))
    comparison_df = run(
        history.feed_extract_reconciliation,
        employee_feed=feed,
        employee_extracts=extracts,
    )
    assert collect_sorted_rows(comparison_df) == [
        (1, "match", None, MAY, date(2022, 5, 2)),
        (2, "differs", "last_name,date_of_birth", MAY, MAY),
        (3, "only_feed", None, MAY, None),
        (4, "only_extract", None, None, MAY),
    ]


def test_age_and_tenure_bands_change_on_anniversary(run):
    extracts = [
        make_extract_row(1, 1, 1, born="1-6-1950"),
        make_extract_row(2, 1, 1, born="1-6-1982", hired="2017-06-01 23:00:00"),
        make_extract_row(3, 1, 2, born="2-6-1982", hired="2017-06-02 00:00:00"),
        make_extract_row(4, 1, 3, born="2-6-2022"),
        make_extract_row(5, 1, 4, born=None, hired="soon"),
        make_extract_row(6, 1, None),
    ]
    assert collect_sorted_rows(
        run(workforce.workforce_age_tenure, employee_extracts=extracts)
    ) == [
        (JUNE, None, None, 2, 0.5),
        (JUNE, 30, 0, 1, 0.25),
        (JUNE, 40, 5, 1, 0.25),
    ]


def test_salary_at_iqr_fence_is_not_an_outlier(run):
    salaries = [(7, salary) for salary in (-6, 10, 10, 20, 35, None)] + [
        (8, 1),
        (None, 2),
    ]
    assignments = [
        (i, 1, 1, title_id, None, salary, MAY, None)
        for i, (title_id, salary) in enumerate(salaries)
    ]
    titles = [(7, "Runner", 1, "Kilns", False)] * 2 + [
        (8, name, 1, "Kilns", False) for name in "ab"
    ]
    assert collect_sorted_rows(
        run(workforce.salary_bands, job_assignments=assignments, job_titles=titles)
    ) == [
        (None, None, 2, 1.25, 1.5, 1.75, 0, 0),
        ("Kilns", 1, 5, 10, 10, 20, 1, 0),
    ]


def test_as_of_lookup_matches_version_starting_on_pay_date(run):
    feed = [record(1, 1, 2, 9), *[record(2, 1, 5, 9)] * 2, record(3, 1, 5, 1)]
    pay_rows = [(1, 1, 1), (2, 1, 4), (3, 1, 5), (3, 1, 5), (4, None, 5), (5, 2, 5)]
    entries = [
        (
            entry_id,
            employee_id,
            1,
            date(2022, 5, day),
            0,
            None,
            1,
            None,
            None,
            datetime(2022, 6, 1),
        )
        for entry_id, employee_id, day in pay_rows
    ]
    enriched_df = run(
        history.scd2_as_of_lookup, employee_feed=feed, pay_entries=entries
    )
    assert collect_sorted_rows(enriched_df, "entry_id", "source_seq") == [
        (1, None),
        (2, 1),
        (3, 3),
        (4, None),
        (5, None),
    ]


def test_incremental_merge_updates_only_from_strictly_newer_records(run):
    feed = [
        record(1, 1, 5, 9),
        record(2, 2, 5, 9),
        record(3, 1, 5, 99),
        *[record(4, 2, 6, 99, last_name=None)] * 2,
    ]
    merged_df = run(incremental.incremental_merge_newer_only, employee_feed=feed)
    assert collect_sorted_rows(merged_df, "source_seq", "last_name", "batch_no") == [
        (1, "Moss", 2),
        (4, None, 3),
    ]


def test_incremental_merge_pushes_batch_filters_down_to_scan(run):
    plans = []
    with watching_writes(plans.append):
        run(
            incremental.incremental_merge_newer_only, employee_feed=[record(1, 1, 1, 1)]
        )
    pushed_filters = re.findall(
        r"(LessThan|GreaterThanOrEqual)\(received_at,([\d-]+)", "".join(plans)
    )
    assert pushed_filters == [
        ("LessThan", "2022-01-01"),
        ("GreaterThanOrEqual", "2022-01-01"),
        ("LessThan", "2022-08-01"),
        ("GreaterThanOrEqual", "2022-08-01"),
    ]
