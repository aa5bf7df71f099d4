"""Compare skew-aware operators with brute-force results, with and without hot key splitting."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from rosterlake.operators import ordered, quantiles, skew
from rosterlake.operators.dedupe import latest_per_key
from rosterlake.sources.literals import inline_rows
from tests.support import (
    assert_same_rows,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)

SCHEMA = "key int, position int, value int"


def make_skewed_rows(count: int = 90, seed: int = 0) -> list[tuple]:
    """Generate skewed rows with 0 and null as the hot keys."""
    rng = random.Random(seed)
    keys = [0] * 12 + [None] * 6 + list(range(1, 12))
    return [
        (rng.choice(keys), n, rng.choice([None, *range(-9, 9)])) for n in range(count)
    ]


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed_spark, how, nulls_match):
    left = inline_rows(skewed_spark, make_skewed_rows(), SCHEMA)
    right = inline_rows(
        skewed_spark, [(0, "a"), (0, "b"), (None, "c"), (3, "d")], "key long, x string"
    )
    join_condition = (
        left.key.eqNullSafe(right.key) if nulls_match else left.key == right.key
    )
    salted_df = skew.salted_join(left, right, ["key"], how, nulls_match=nulls_match)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left.join(right, join_condition, how).drop(right.key)
    )


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(skew.HOT_KEY_ROWS_SETTING, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    duplicates_df = session.range(0, 32_000, 1, 32).selectExpr("id div 32000 as key")
    joined_df = skew.salted_join(duplicates_df, session.range(9).toDF("key"), ["key"])
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) <= 32_000 / 3


def test_all_hot_keys_are_split_regardless_of_key_count(skewed_spark):
    df = skewed_spark.range(12_000 * 7 + 6).selectExpr("id div 7 as key")
    split_counts_df = skew.find_hot_keys(df, ["key"]).with_parts(df.distinct())
    assert collect_sorted_rows(split_counts_df.groupBy("_parts").count()) == [
        (1, 1),
        (2, 12_000),
    ]


def test_latest_per_key_applies_window_group_limit_before_shuffle(spark):
    latest_df = latest_per_key(
        spark.range(99).selectExpr("id div 9 as key", "id"), ["key"], ["id"]
    )
    plan_tree = get_physical_plan(latest_df).split("\n\n")[0]
    assert "WindowGroupLimit" in plan_tree[plan_tree.index("Exchange") :]


def test_running_aggregates(any_spark):
    rows = make_skewed_rows()
    expected = []
    for key, position, _ in rows:
        preceding = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        expected.append(
            (
                position,
                sum(preceding) if preceding else None,
                min(preceding, default=None),
            )
        )
    totals_df = ordered.add_running_aggregates(
        inline_rows(any_spark, rows, SCHEMA),
        ["key"],
        [desc("position")],
        total=(F.sum, "value"),
        least=(F.min, "value"),
    )
    assert collect_sorted_rows(totals_df, "position", "total", "least") == expected


@pytest.mark.parametrize("count", [2, 15])
def test_preceding_values_span_slice_boundaries(any_spark, count):
    rows = make_skewed_rows()
    expected = []
    for key, position, _ in rows:
        preceding = [v for k, p, v in rows if k == key and p < position][-count:]
        expected.append((position, [v for v in preceding if v is not None]))
    df = inline_rows(any_spark, rows, SCHEMA)
    actual_df = ordered.add_preceding_values(
        df, ["key"], ["position"], "value", count, "before"
    )
    assert collect_sorted_rows(actual_df, "position", "before") == expected


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(any_spark, forward):
    left = make_skewed_rows(seed=1)
    right = make_skewed_rows(30, seed=2)
    expected = []
    for key, position, time in left:
        candidates = [
            (t, n) for k, n, t in right if k == key and None not in (k, t, time)
        ]
        if forward:
            match = min(
                (candidate for candidate in candidates if candidate[0] >= time),
                default=(None, None),
            )
        else:
            match = max(
                (candidate for candidate in candidates if candidate[0] <= time),
                default=(None, None),
            )
        expected.append((position, *match))
    joined_df = ordered.as_of_join(
        inline_rows(any_spark, left, SCHEMA),
        inline_rows(any_spark, right, "key int, number int, time int"),
        ["key"],
        "value",
        "time",
        forward=forward,
    )
    assert collect_sorted_rows(joined_df, "position", "time", "number") == expected


def test_exact_quantiles(any_spark):
    rows = make_skewed_rows()
    probabilities = {"least": 0.0, "q1": 0.25, "p95": 0.95, "most": 1.0}
    values_by_key = {
        key: [v for k, _, v in rows if k == key and v is not None] for key, _, _ in rows
    }
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in values_by_key.items()
        if values
    ]
    actual_df = quantiles.exact_quantiles(
        inline_rows(any_spark, rows, SCHEMA), "value", probabilities, ["key"]
    )
    assert_same_rows(collect_sorted_rows(actual_df), sort_rows(expected))


@pytest.mark.parametrize("exact", [True, False])
def test_only_values_outside_iqr_fences_are_outliers(frame, exact):
    df = frame([(-1,), (2,), (3,), (4,), (100,), (None,)], "value int")
    flagged_df = quantiles.flag_outliers(df, "value", exact=exact)
    assert set(collect_sorted_rows(flagged_df, "lower_fence", "upper_fence")) == {
        (-1.0, 7.0)
    }
    assert [
        flag for _, flag in collect_sorted_rows(flagged_df, "value", "is_outlier")
    ] == [False] * 5 + [True]
