"""Data quality tests with hand-computed results: rules, suites, quality gate, freshness and profiling."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from rosterlake.functions.dates import timestamp_literal
from rosterlake.operators import profiling
from rosterlake.plans import quality, records
from rosterlake.quality import rules
from rosterlake.quality.freshness import FreshnessThresholds
from rosterlake.quality.gate import Gate
from rosterlake.quality.suite import FailureStore, find_failures, run_suite
from rosterlake.sources.inputs import read_input
from rosterlake.warehouse.rules import build_feed_rules, build_table_rules
from tests.support import get_physical_plan, collect_sorted_rows

TODAY = date(2022, 9, 5)


@pytest.fixture
def column(frame):
    return lambda values, data_type="int": frame(
        [(value,) for value in values], f"a {data_type}"
    )


def test_each_rule_returns_expected_failures(column):
    numbers_df = column([-1, 0, 3, 3, None, None])
    parent_df = column([-1, 0, 0, None])
    cases = [
        (rules.not_null("a"), [(None,), (None,)]),
        (rules.positive_value("a"), [(-1,), (0,)]),
        (rules.in_range("a", 0, 3), [(-1,)]),
        (rules.unique("a"), [(3, 2)]),
        (rules.accepted_values("a", [0, -1]), [(3, 2)]),
        (rules.referential_integrity("a", parent_df), [(3,)]),
        (rules.relationships("a", parent_df), [(3,), (3,)]),
        (rules.row_count_minimum(6), []),
        (rules.row_count_minimum(7), [(6,)]),
    ]
    for rule, expected in cases:
        assert collect_sorted_rows(rule.failures(numbers_df)) == expected, rule.name


def test_rules_flag_blank_strings_and_future_dates(column):
    strings_df = column(["", "  ", "\t", None], "string")
    assert collect_sorted_rows(rules.not_empty_string("a").failures(strings_df)) == [
        ("",),
        ("  ",),
    ]
    timestamps_df = column(
        [datetime(2022, 9, 5, 23), datetime(2022, 9, 6), None], "timestamp_ntz"
    )
    assert collect_sorted_rows(
        rules.date_in_past("a", TODAY).failures(timestamps_df)
    ) == [(datetime(2022, 9, 6),)]


def test_suite_reports_every_rule_and_overwrites_stored_failures(
    spark, column, tmp_path
):
    store = FailureStore(spark, str(tmp_path))
    custom_rule = rules.Rule("user's own", "a", col("a") > 5, rules.ERROR)
    rules_by_table = {
        "t": [
            rules.not_null("a"),
            rules.unique("a"),
            rules.row_count_minimum(2),
            custom_rule,
        ]
    }

    def run_rules(values):
        report_df = run_suite({"t": column(values)}, rules_by_table, store)
        return {
            row.rule_name: (row.failures, row.status) for row in report_df.collect()
        }

    assert run_rules([None, 7, 7]) == {
        "not_null": (1, "warn"),
        "unique": (1, "warn"),
        "row_count_minimum": (0, "pass"),
        "user's own": (2, "error"),
    }
    assert collect_sorted_rows(
        store.of_rule("t", "unique", "a"), "field_value", "n_records"
    ) == [("7", 2)]
    assert collect_sorted_rows(store.of_rule("t", "user's own", "a"), "record.a") == [
        (7,),
        (7,),
    ]

    assert run_rules([1])["row_count_minimum"] == (1, "warn")
    assert collect_sorted_rows(store.of_rule("t", "unique", "a"), "field_value") == []
    assert collect_sorted_rows(
        store.of_rule("t", "row_count_minimum"), "n_records"
    ) == [(1,)]


def test_rejects_duplicate_rules_and_unknown_severity(spark, column, tmp_path):
    with pytest.raises(ValueError, match="two rules"):
        run_suite(
            {"t": column([1])},
            {"t": [rules.not_null("a")] * 2},
            FailureStore(spark, tmp_path),
        )
    with pytest.raises(ValueError, match="severity"):
        rules.Rule("own", "a", lit(True), "fatal")


def test_row_rules_share_one_scan(spark, awkward_data):
    failures_df = find_failures(
        read_input(spark, awkward_data, "employee_feed"), build_feed_rules(TODAY)
    )
    assert get_physical_plan(failures_df).count("ReadSchema") == 1


def test_warehouse_defines_54_rules_with_warn_severity(spark):
    all_rules = [
        rule
        for table_rules in build_table_rules(TODAY).values()
        for rule in table_rules
    ]
    assert [rule.severity for rule in all_rules] == [rules.WARN] * 54


def test_row_count_error_reports_table_with_actual_and_required_counts(
    spark, column, awkward_data
):
    rules.assert_row_count(column([1, 2, 3]), "small", 3)
    with pytest.raises(
        rules.QualityError, match="small holds 3 rows where 4 are required"
    ):
        rules.assert_row_count(column([1, 2, 3]), "small", 4)
    with pytest.raises(rules.QualityError, match="departments holds 7 rows where 8"):
        quality.check_row_count_minimum(spark, awkward_data, 8, 0, abort=True)


def test_strict_casting_fails_on_unparseable_date(spark, awkward_data):
    with pytest.raises(PySparkException, match="Unreadable value"):
        records.typed_projection_quarantine(spark, awkward_data, strict=True)


def test_quality_gate_checks_unrounded_null_percentage_and_min_rows(spark):
    def evaluate_gate(row_count, null_count, gate=Gate()):
        df = spark.range(row_count).selectExpr(
            f"if(id < {null_count}, null, 1) as b", "b as a", "id"
        )
        return tuple(gate.verdict(df).first())

    assert evaluate_gate(20, 1) == (20, "a", 1, Decimal("5.00"), True)
    assert evaluate_gate(100_000, 5_001) == (
        100_000,
        "a",
        5_001,
        Decimal("5.00"),
        False,
    )
    assert evaluate_gate(0, 0) == (0, "a", 0, None, False)
    assert evaluate_gate(8, 1, Gate(max_null_percentage=12.5))[-1]
    assert not evaluate_gate(8, 0, Gate(min_rows=9))[-1]


def test_quality_gate_fails_on_rule_errors_but_not_warnings(column):
    def passes_gate(severity, values):
        gate = Gate(rules=[rules.in_range("a", 0, 9, severity=severity)])
        return gate.verdict(column(values)).first().passed

    assert passes_gate(rules.WARN, [1, 10]) and passes_gate(rules.ERROR, [1, 9])
    assert not passes_gate(rules.ERROR, [1, 10])


def test_freshness_status_changes_one_second_past_each_threshold(frame):
    now = datetime(2022, 3, 14, 6)
    ages = [
        timedelta(hours=h, seconds=s)
        for h, s in ((-1, 0), (24, 0), (24, 1), (48, 0), (48, 1))
    ]
    sources_df = frame(
        enumerate([*[now - age for age in ages], None]), "source int, at timestamp_ntz"
    )
    freshness_df = FreshnessThresholds().check(
        sources_df, "at", timestamp_literal(now), ["source"]
    )
    statuses = [
        status for _, status in collect_sorted_rows(freshness_df, "source", "status")
    ]
    assert statuses == ["pass", "pass", "warn", "warn", "error", "error"]
    empty_df = sources_df.where("source < 0")
    assert (
        FreshnessThresholds()
        .check(empty_df, "at", timestamp_literal(now))
        .first()
        .status
        == "error"
    )


def test_profiling_metrics(column):
    df = column([1, 1, 2, None])
    assert collect_sorted_rows(profiling.profile_duplicates(df, ["a"])) == [
        (4, 2, 2, 1)
    ]
    assert collect_sorted_rows(profiling.profile_nulls(df)) == [
        ("a", 4, 1, Decimal("25.00"), True)
    ]
    assert collect_sorted_rows(profiling.column_stats(df, ["a"])) == [
        ("a", 1.0, 2.0, 4 / 3, 4, 3)
    ]
    assert collect_sorted_rows(profiling.compare_row_counts(column([1]), df)) == [
        (1, 4, -3)
    ]
