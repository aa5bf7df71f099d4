"""Tests for column expressions against hand-computed values. All names and dates are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.errors import PySparkException

from rosterlake.functions import dates, keys, numbers, text
from rosterlake.operators.shaping import (
    conform_to_schema,
    count_parse_errors,
    parse_columns,
    union_all,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def evaluate(frame):
    """Return a helper that checks an expression against ``(*inputs, expected)`` cases."""

    def assert_results(expression, schema, cases):
        results = (
            frame([case[:-1] for case in cases], schema).select(expression).collect()
        )
        assert [row[0] for row in results] == [case[-1] for case in cases]

    return assert_results


def test_day_first_dates_are_parsed_strictly(evaluate):
    valid_cases = [("1-9-1975", date(1975, 9, 1)), ("29-02-2000", date(2000, 2, 29))]
    invalid_dates = [
        "29-2-1900",
        "1-9-75",
        "001-9-1975",
        " 1-9-1975",
        "1-9-1975\n",
        "1-9-0000",
        "",
        None,
    ]
    cases = valid_cases + [(value, None) for value in invalid_dates]
    evaluate(dates.parse_day_first_date("a"), "a string", cases)


def test_iso_dates_and_timestamps_are_parsed_strictly(evaluate):
    invalid_dates = [
        "2022-9-01",
        "2022-09-01 ",
        "2022-09-01T",
        "+2022-09-01",
        "2022-13-01",
    ]
    cases = [
        ("2022-09-01", date(2022, 9, 1)),
        *[(value, None) for value in invalid_dates],
    ]
    evaluate(dates.parse_iso_date("a"), "a string", cases)
    invalid_timestamps = [
        "2022-09-01",
        "2022-09-01 24:00:00",
        "2022-09-01 08:00:60",
        "2022-09-01 08:00:00Z",
    ]
    cases = [("2022-03-13 02:30:00", datetime(2022, 3, 13, 2, 30))] + [
        (t, None) for t in invalid_timestamps
    ]
    evaluate(dates.parse_iso_timestamp("a"), "a string", cases)


def test_durations_round_down_and_ignore_daylight_saving(evaluate):
    dst_gap_time = datetime(2022, 3, 13, 2, 30)
    cases = [
        (dst_gap_time, datetime(2022, 3, 13, 3, 30, 0, 999), 3_600_000),
        (dst_gap_time, datetime(2022, 3, 13, 2, 29, 59, 999_999), -1),
        (dst_gap_time, None, None),
    ]
    evaluate(dates.millis_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", cases)


def test_leap_day_anniversary_is_march_first_in_non_leap_years(evaluate):
    leap_day = date(2000, 2, 29)
    cases = [
        (leap_day, date(2001, 2, 28), 0),
        (leap_day, date(2001, 3, 1), 1),
        (leap_day, date(2004, 2, 29), 4),
        (leap_day, date(2000, 2, 28), None),
    ]
    evaluate(dates.completed_years("a", "b"), "a date, b date", cases)


def test_surrogate_key_treats_null_as_empty_string(evaluate):
    cases = [
        (1, "2022-09-01", "7f15d6b086d6cd614b73af6791a2130d"),
        (1, None, "77529b68d130d125ff07a534a7b69adb"),
        (1, "", "77529b68d130d125ff07a534a7b69adb"),
    ]
    evaluate(keys.surrogate_key("a", "b"), "a bigint, b string", cases)


def test_strict_hash_drops_trailing_zeros_and_propagates_nulls(evaluate):
    cases = [
        (
            "x",
            datetime(2022, 9, 1, 6, 0, 0, 120_000),
            md5(b"x2022-09-01 06:00:00.12").hexdigest(),
        ),
        ("x", datetime(2022, 9, 1, 6), md5(b"x2022-09-01 06:00:00").hexdigest()),
        (None, datetime(2022, 9, 1, 6), None),
    ]
    evaluate(keys.strict_hash("a", "b"), "a string, b timestamp_ntz", cases)


def test_cents_to_dollars_is_exact_and_rounds_half_away_from_zero(evaluate):
    evaluate(
        numbers.cents_to_dollars("a"),
        "a bigint",
        [(2**63 - 1, Decimal(2**63 - 1) / 100)],
    )
    cases = [(12_345, Decimal("123.5")), (-12_345, Decimal("-123.5")), (None, None)]
    evaluate(numbers.cents_to_dollars("a", 1), "a bigint", cases)
    evaluate(numbers.cents_to_dollars("a", 0), "a bigint", [(149, 1), (-150, -2)])


def test_safe_divide_returns_default_only_for_zero_or_null_denominator(evaluate):
    cases = [(7, 2, 3.5), (7, 0, -1), (7, None, -1), (None, 2, None), (None, 0, -1)]
    evaluate(numbers.safe_divide("a", "b", -1), "a int, b int", cases)
    evaluate(
        numbers.safe_divide("a", "b", integer=True),
        "a int, b int",
        [(-7, 2, -3), (7, 0, 0)],
    )


def test_percentages_round_half_up(evaluate):
    cases = [
        (2, 3, Decimal("66.67")),
        (1, 800, Decimal("0.13")),
        (5, 5, 100),
        (0, 0, None),
    ]
    evaluate(numbers.percentage("a", "b"), "a bigint, b bigint", cases)


def test_full_name_lookup_label_and_is_blank(evaluate):
    cases = [("Ada", "Moss", "Ada Moss"), ("Ada", None, None), ("", "", " ")]
    evaluate(text.full_name("a", "b"), "a string, b string", cases)
    evaluate(
        text.lookup_label("a", {1: "one"}),
        "a int",
        [(1, "one"), (8, None), (None, None)],
    )
    cases = [("", True), ("  ", True), ("\t", False), ("\u00a0", False), (None, None)]
    evaluate(text.is_blank("a"), "a string", cases)


def test_conform_to_schema_reorders_rounds_and_rejects_invalid_casts(frame):
    df = frame(
        [(2.7, "12", "spare"), (None, None, "spare")], "a double, b string, c string"
    )
    assert collect_sorted_rows(conform_to_schema(df, "b int, a int")) == [
        (None, None),
        (12, 3),
    ]
    with pytest.raises(PySparkException, match="Unreadable value in c: spare"):
        conform_to_schema(df, "c int").collect()


def test_parse_errors_are_counted_or_raised_in_strict_mode(frame):
    df = frame([("soon",), (None,)], "day string")
    parsers = {"day": dates.parse_iso_date}
    assert collect_sorted_rows(parse_columns(df, parsers)) == [(None,), (None,)]
    assert collect_sorted_rows(count_parse_errors(df, parsers)) == [(1,)]
    with pytest.raises(PySparkException, match="Unreadable value in day: soon"):
        parse_columns(df, parsers, strict=True).collect()


def test_union_all_matches_columns_by_name_and_keeps_duplicates(frame):
    first_df = frame([(1, "x")], "a int, b string")
    second_df = frame([("y",)], "b string")
    assert collect_sorted_rows(union_all([first_df, second_df, first_df])) == [
        (None, "y"),
        (1, "x"),
        (1, "x"),
    ]
