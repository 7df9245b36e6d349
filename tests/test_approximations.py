"""Tests that sketch-based jobs stay within their documented error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from milkshed.jobs import source
from milkshed.operators.groups import Grouping
from milkshed.operators.peers import (
    add_approx_peer_percentile,
    compute_approx_peer_statistics,
)
from milkshed.statements import expand_statements
from tests.support import assert_same_rows, collect_rows, run_sql

PARAMETRIZE_DATASETS = pytest.mark.parametrize("tables", ["messy_dir", "small_dir"])


def is_approx_median(estimate, values):
    ordered, size = sorted(values), len(values)
    return (
        ordered[max(math.floor(0.49 * size), 1) - 1]
        <= estimate
        <= ordered[min(math.ceil(0.51 * size), size - 1)]
    )


def assert_statistics_match(values, n_peers, mean, median, mad):
    assert (n_peers, mean) == (len(values), pytest.approx(statistics.fmean(values)))
    assert is_approx_median(median, values)
    assert is_approx_median(mad, [abs(value - median) for value in values])


def assert_percentiles_accurate(pairs):
    """Assert that one group's ``(value, percentile)`` pairs are monotonic and within 0.01 of the exact percentile rank."""
    values, percentiles = zip(*sorted(pairs))
    assert list(percentiles) == sorted(percentiles) and len(set(pairs)) == len(
        set(values)
    )
    for value, percentile in set(pairs):
        lower, upper = (
            bisect_fn(values, value) / len(values)
            for bisect_fn in (bisect_left, bisect_right)
        )
        assert max(lower - 0.01, 0) <= percentile <= min(upper + 0.01, 1)


@pytest.fixture
def large_group(spark):
    """A skewed group with far more values than a sketch retains, a third of them tied."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "'all' AS key", "IF(id % 3 = 0, 2D, exp(randn(1) * 3)) AS x"
    )


@pytest.mark.parametrize("limit", [100_000, 100], ids=["one task", "merged sketches"])
def test_approx_statistics_for_large_group(large_group, limit):
    grouping = Grouping.measure(large_group, ["key"], limit)
    ((_, *stats),) = collect_rows(
        compute_approx_peer_statistics(large_group, grouping, "x")
    )
    assert_statistics_match([x for _, x in collect_rows(large_group)], *stats)


def test_approx_percentiles_for_large_group(large_group):
    assert_percentiles_accurate(
        collect_rows(
            add_approx_peer_percentile(large_group, ["key"], "x", "place"), "x", "place"
        )
    )


@PARAMETRIZE_DATASETS
def test_approx_peer_benchmark(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """SELECT short_desc, agg_level_desc, year, reference_period_desc, list(number) FROM $source_cells
        WHERE number IS NOT NULL AND reference_period_desc IS NOT NULL AND state_alpha NOT IN ('US', 'OT')
        GROUP BY ALL"""
    groups = {
        row[:4]: row[4]
        for row in run_sql(data_dir, expand_statements(exact_sql)).fetchall()
    }
    result = collect_rows(source.approx_peer_benchmark(spark, data_dir))
    assert_same_rows([row[:4] for row in result], groups)
    for row in result:
        assert_statistics_match(groups[row[:4]], *row[4:])


@PARAMETRIZE_DATASETS
def test_approx_county_percentile(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = collect_rows(source.approx_county_percentile(spark, data_dir))
    assert_same_rows(
        [row[:5] for row in result],
        run_sql(data_dir, expand_statements("FROM $county_values")).fetchall(),
    )
    groups = defaultdict(list)
    for label, _, _, year, value, percentile in result:
        groups[label, year].append((value, percentile))
    for pairs in groups.values():
        assert_percentiles_accurate(pairs)


@PARAMETRIZE_DATASETS
def test_approx_source_profile(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """SELECT group_desc, year, count(*), count(DISTINCT short_desc), count(DISTINCT state_alpha),
        count(DISTINCT [agg_level_desc, state_alpha, county_code])
        FROM observations GROUP BY group_desc, ROLLUP (year)"""
    exact_counts = {row[:3]: row[3:] for row in run_sql(data_dir, exact_sql).fetchall()}
    result = collect_rows(source.approx_source_profile(spark, data_dir))
    assert_same_rows([row[:3] for row in result], exact_counts)
    for row in result:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.03)
