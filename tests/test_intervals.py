"""Date interval tests with hand-computed expected results."""

from datetime import date, datetime, timedelta

from rosterlake.operators import intervals
from rosterlake.sources.literals import inline_rows
from tests.support import collect_sorted_rows

KEY = ["id"]
INTERVALS_SCHEMA = "number int, id int, team string, start_date date, end_date date"


def day(month: int, day_of_month: int) -> date:
    return date(2022, month, day_of_month)


def test_interval_check_compares_against_all_preceding_intervals(frame):
    interval_rows = [
        (1, 1, "a", day(1, 1), day(3, 1)),
        (2, 1, "a", day(1, 5), day(1, 6)),
        (3, 1, "a", day(3, 1), day(4, 1)),
        (4, 1, "a", day(4, 2), None),
        (5, 1, "a", day(5, 1), day(5, 1)),
        (6, 1, "a", day(9, 1), day(9, 2)),
    ]
    issues_df = intervals.find_interval_issues(
        frame(interval_rows, INTERVALS_SCHEMA), KEY, "number"
    )
    assert collect_sorted_rows(issues_df, "number", "covered_until", "problem") == [
        (2, day(3, 1), "overlap"),
        (4, day(4, 1), "gap"),
        (5, None, "empty"),
        (6, None, "overlap"),
    ]


def test_interval_includes_start_date_and_excludes_end_date(frame):
    intervals_df = frame([(1, 1, "a", day(2, 1), day(3, 1))], INTERVALS_SCHEMA)
    facts = [(1, day(1, 31)), (1, day(2, 1)), (1, day(3, 1)), (1, None), (2, day(2, 1))]
    assert collect_sorted_rows(
        intervals.find_facts_outside_intervals(
            frame(facts, "id int, paid date"), intervals_df, KEY, "paid"
        )
    ) == [
        (1, day(1, 31), None),
        (1, day(3, 1), day(3, 1)),
        (2, day(2, 1), None),
    ]


def test_headcount_reverts_to_original_team_after_temporary_assignment(frame):
    interval_rows = [
        (1, 1, "home", date(2020, 1, 1), day(5, 31)),
        (2, 1, None, day(2, 28), day(3, 1)),
        (3, 1, "never at a month's end", day(4, 2), day(4, 30)),
    ]
    headcount_df = intervals.compute_month_end_headcount(
        frame(interval_rows, INTERVALS_SCHEMA),
        "id",
        "team",
        "number",
        day(1, 1),
        day(6, 1),
    )
    assert collect_sorted_rows(headcount_df) == [
        (day(1, 31), "home", 1, 0, 0),
        (day(2, 28), None, 1, 1, 0),
        (day(2, 28), "home", 0, 0, 1),
        (day(3, 31), None, 0, 0, 1),
        (day(3, 31), "home", 1, 1, 0),
        (day(4, 30), "home", 1, 0, 0),
        (day(5, 31), "home", 0, 0, 1),
    ]


def test_alignment_matches_versions_across_time_buckets(any_spark):
    start_times = [datetime(2022, 1, 1) + timedelta(days=n) for n in range(200)]
    versions = [
        (1, n, *bounds)
        for n, bounds in enumerate(zip(start_times, [*start_times[1:], None]))
    ]
    interval_rows = [
        (1, 1, "a", start_times[60].date(), start_times[130].date()),
        (2, 1, "a", day(12, 1), None),
    ]
    aligned_df = intervals.align_with_history(
        inline_rows(any_spark, interval_rows, INTERVALS_SCHEMA),
        inline_rows(
            any_spark,
            versions,
            "id int, n int, valid_from timestamp_ntz, valid_to timestamp_ntz",
        ),
        KEY,
    )
    expected = [
        (1, n, start_times[n].date(), start_times[n + 1].date()) for n in range(60, 130)
    ]
    assert collect_sorted_rows(
        aligned_df, "number", "n", "period_from", "period_to"
    ) == [
        *expected,
        (2, 199, day(12, 1), None),
    ]
