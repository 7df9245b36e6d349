"""WholeGroups and SlicedGroups must both match a plain Python reference implementation."""

import random
import statistics
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from milkshed.operators.groups import Grouping, SlicedGroups, WholeGroups
from milkshed.operators.joins import join_null_safe, tiled_left_join
from milkshed.operators.trends import (
    baseline_index,
    rolling_sum,
    seasonal_change,
    with_trends,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)

GROUP_SIZES = {"hot": 300, None: 41, "even": 4, "lone": 1}
PARAMETRIZE_GROUPINGS = pytest.mark.parametrize(
    "groups", [WholeGroups(["key"]), SlicedGroups(["key"])], ids=["whole", "sliced"]
)


@pytest.fixture(scope="module")
def values():
    """Return sorted values by key. A third of each group shares one value, to exercise ties."""
    rng = random.Random(2)
    return {
        key: sorted(
            7.0 if index % 3 == 1 else float(rng.randint(-50, 50))
            for index in range(size)
        )
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture
def rows(spark, values):
    pairs = [(key, value) for key, group in values.items() for value in group]
    return make_df(
        spark, random.Random(3).sample(pairs, len(pairs)), "key string, x double"
    )


@PARAMETRIZE_GROUPINGS
def test_median_and_aggregates(rows, values, groups):
    result_df = groups.with_aggregates(
        groups.with_median(rows, "median", "x"), {"total": F.sum("x")}
    )
    expected = [
        (key, x, statistics.median(group), sum(group))
        for key, group in values.items()
        for x in group
    ]
    assert_same_rows(result_df, expected)


@PARAMETRIZE_GROUPINGS
def test_median_ignores_nulls_and_keeps_their_rows(spark, groups):
    df = make_df(
        spark,
        [("a", None), ("a", 1.0), ("a", 2.0), ("b", None)],
        "key string, x double",
    )
    expected = [("a", None, 1.5), ("a", 1.0, 1.5), ("a", 2.0, 1.5), ("b", None, None)]
    assert_same_rows(groups.with_median(df, "median", "x"), expected)


@PARAMETRIZE_GROUPINGS
def test_with_standing_counts_smaller_and_greater_values(rows, values, groups):
    expected = [
        (
            key,
            x,
            sum(other < x for other in group),
            sum(other > x for other in group),
            len(group),
        )
        for key, group in values.items()
        for x in group
    ]
    assert_same_rows(
        groups.with_standing(rows, "x", "smaller", "greater", "size"), expected
    )


@PARAMETRIZE_GROUPINGS
def test_exclusive_running_total_in_descending_order(rows, values, groups):
    expected = [
        (key, x, float(sum(group[index + 1 :])))
        for key, group in values.items()
        for index, x in enumerate(group)
    ]
    assert_same_rows(
        groups.with_totals_before(rows, {"before": "x"}, [desc("x")]), expected
    )


def test_trends_are_correct_across_slice_boundaries(rows, values, tiny_tasks):
    trends = {
        "change": seasonal_change("x"),
        "sum": rolling_sum("x"),
        "index": baseline_index("x"),
    }
    expected = [
        (
            key,
            x,
            x - group[index - 12] if index >= 12 else None,
            sum(group[index - 11 : index + 1]) if index >= 11 else None,
            100 * x / group[0],
        )
        for key, group in values.items()
        for index, x in enumerate(group)
    ]
    assert_same_rows(
        with_trends(rows, Grouping.measure(rows, ["key"]), ["x"], trends), expected
    )


def test_only_groups_over_the_limit_are_oversized(rows):
    assert Grouping.measure(rows, ["key"], limit=300).oversized is None
    assert_same_rows(
        Grouping.measure(rows, ["key"], limit=40).oversized, [("hot",), (None,)]
    )


def largest_task_share(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_group_of_identical_rows_is_spread_across_partitions(spark):
    duplicates_df = spark.range(8000).selectExpr("'hot' AS key", "1D AS x")
    assert (
        largest_task_share(
            SlicedGroups(["key"]).with_totals_before(
                duplicates_df, {"before": "x"}, ["x"]
            )
        )
        < 0.25
    )


def test_tiled_join_matches_plain_left_joins(spark):
    sides = [
        [("hot", i % 5) for i in range(12)]
        + [("lone", 0), ("unmatched", 0), (None, 0)],
        [("hot", i % 4) for i in range(9)] + [("lone", None), ("stray", 0), (None, 1)],
        [("lone", i) for i in range(30)] + [("hot", 1), ("hot", 1)],
    ]
    lookups = [defaultdict(list) for _ in sides]
    for side, values_by_key in zip(sides, lookups):
        for key, value in side:
            values_by_key[key].append(value)
    expected = [
        (key, value, *matches)
        for key, value in sides[0]
        for matches in product(
            *[(key and values_by_key[key]) or [None] for values_by_key in lookups[1:]]
        )
    ]
    left_df, *right_dfs = [
        make_df(spark, side, f"key string, v{index} int")
        for index, side in enumerate(sides)
    ]
    assert_same_rows(
        tiled_left_join(left_df, right_dfs, ["key"], tile_rows=4), expected
    )


def test_tiled_join_spreads_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(200).selectExpr("'hot' AS key", f"0 AS {name}") for name in "ab"
    )
    joined_df = tiled_left_join(left_df, [right_df], ["key"], tile_rows=100)
    assert joined_df.count() == 200 * 200
    assert largest_task_share(joined_df) < 0.25


def test_null_safe_join_supports_aqe_skew_handling(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with settings(spark, skew_join_conf):
        skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
            "IF(id % 4 > 0, 0, id) AS key", "id"
        )
        joined_df = join_null_safe(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in get_physical_plan(joined_df)
