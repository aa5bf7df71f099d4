"""Verify that approximate profiles stay within their error bounds of the exact results."""

import pytest

from rosterlake.operators import sketches
from rosterlake.plans import profiles
from rosterlake.plans.common_sql import RECORD_DATE, valid_records
from tests.support import collect_sorted_rows, run_sql, get_sample_data_dir


@pytest.fixture(params=["sample", "awkward", "empty"])
def data(request, awkward_data, empty_data):
    return {
        "sample": get_sample_data_dir("sf0.1"),
        "awkward": awkward_data,
        "empty": empty_data,
    }[request.param]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_near_quantile(
    estimate: float, values: list, probability: float, rank_error: float
) -> None:
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (probability + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (probability - rank_error) * len(values) - 1
    )


def test_approx_column_profile_is_within_error_bounds(spark, data):
    columns, rows = run_sql("FROM employee_feed", data)
    profile = profiles.approx_column_profile(spark, data).collect()
    assert [row.column_name for row in profile] == columns
    for index, row in enumerate(profile):
        non_null_values = [
            values[index] for values in rows if values[index] is not None
        ]
        assert (row.row_count, row.non_null_count) == (len(rows), len(non_null_values))
        assert row.approx_distinct == approx_count(len(set(non_null_values)))
        assert row.approx_distinct <= len(non_null_values)
        assert row.approx_duplicates == len(rows) - row.approx_distinct


def test_approx_employees_seen_is_within_error_bounds(spark, data):
    _, monthly_ids = run_sql(
        f"""SELECT year(valid_from) * 12 + month(valid_from), list(employee_id)
            FROM {valid_records("employee_feed")} GROUP BY 1""",
        data,
    )

    def approx_distinct(start: int, end: int):
        return approx_count(
            len(
                {
                    emp_id
                    for month, ids in monthly_ids
                    if start <= month <= end
                    for emp_id in ids
                }
            )
        )

    actual = [
        row[1:]
        for row in collect_sorted_rows(profiles.approx_employees_seen(spark, data))
    ]
    assert actual == [
        (
            len(ids),
            approx_distinct(m, m),
            approx_distinct(m - 11, m),
            approx_distinct(0, m),
        )
        for m, ids in monthly_ids
    ]


def test_approx_outlier_fences_are_within_error_bounds(spark, data):
    sql = "SELECT pay_type, list(amount_cents) FROM pay_entries WHERE amount_cents NOTNULL GROUP BY 1"
    amounts_by_pay_type = dict(run_sql(sql, data)[1])
    for row in profiles.approx_outlier_fences(spark, data).collect():
        values, iqr_margin = [
            float(v) for v in amounts_by_pay_type.pop(row.pay_type)
        ], 1.5 * (row.q3 - row.q1)
        assert row.n == len(values)
        assert_near_quantile(row.q1, values, 0.25, 0.005)
        assert_near_quantile(row.q3, values, 0.75, 0.005)
        assert row.low_outliers == sum(value < row.q1 - iqr_margin for value in values)
        assert row.high_outliers == sum(value > row.q3 + iqr_margin for value in values)
    assert not amounts_by_pay_type


def test_approx_arrival_lag_is_within_error_bounds(spark, data):
    sql = f"""
        SELECT source_system, list(lag)
        FROM (SELECT *, floor(epoch(received_at - {RECORD_DATE})) AS lag FROM employee_feed)
        WHERE lag NOTNULL GROUP BY 1"""
    lags_by_source = dict(run_sql(sql, data)[1])
    for (
        source_system,
        row_count,
        over_day,
        over_two_days,
        *estimates,
    ) in profiles.approx_arrival_lag(spark, data).collect():
        values = lags_by_source.pop(source_system)
        assert row_count == len(values)
        assert over_day == sum(value > 86_400 for value in values)
        assert over_two_days == sum(value > 172_800 for value in values)
        for estimate, probability in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(estimate, values, probability, 0.002)
    assert not lags_by_source


def test_find_frequent_values_includes_value_at_exact_threshold(spark):
    df = spark.range(0, 100_000, 1, 7).selectExpr("if(id % 100 = 0, -1, id) as key")
    assert collect_sorted_rows(sketches.find_frequent_values(df, "key", 0.01)) == [
        (-1, 1_000, 100_000)
    ]
