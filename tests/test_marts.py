"""Tests for the warehouse's business rules, using cases small enough to verify by hand."""

from datetime import date

import pytest

from milkshed.jobs.tables import derive_relations
from milkshed.plans import reports
from milkshed.plans.intermediate import annual_panel, peer_benchmark
from milkshed.plans.marts import productivity_ranking
from milkshed.plans.quality import (
    check_herd_size,
    check_reconciliation,
    check_yield_band,
)
from milkshed.plans.relations import LazyRelations
from tests.support import (
    assert_same_rows,
    make_df,
    make_monthly_rows,
    make_raw_df,
    make_raw_row,
    collect_rows,
)

ANNUAL_SCHEMA = """state_alpha string, annual_milk_per_cow_lb double, is_us_total boolean, is_complete_year boolean,
    year int, state_name string, state_fips string, annual_production_lb double, avg_milk_cow_head double"""
BENCHMARK_SCHEMA = """year int, n_states bigint, mean_milk_per_cow_lb double, stddev_milk_per_cow_lb double,
    median_milk_per_cow_lb double, mad_milk_per_cow_lb double"""


def make_relations(spark, **rows_by_series):
    rows_by_series["yield"] = rows_by_series.pop("per_cow", [])
    return LazyRelations(
        lambda series: make_raw_df(spark, rows_by_series.get(series.name, []))
    )


def make_annual_yields_df(spark, *yields, others=()):
    peer_rows = [
        (f"P{index}", float(value), False, True, 2020)
        for index, value in enumerate(yields)
    ]
    return make_df(spark, [*peer_rows, *others], ANNUAL_SCHEMA)


def collect_ranking(annual_df, *columns, benchmark=None):
    return collect_rows(
        productivity_ranking(annual_df, benchmark or peer_benchmark(annual_df)).orderBy(
            "state_alpha"
        ),
        *columns,
    )


def make_herd_rows(state, first_year, counts):
    return [
        make_raw_row(state, year, "YEAR", count)
        for year, count in enumerate(counts, first_year)
    ]


def test_peers_are_scored_against_supplied_benchmark(spark):
    non_peer_rows = [
        ("US", 900.0, True, True, 2020),
        ("Q", 900.0, False, False, 2020),
        ("R", None, False, True, 2020),
    ]
    annual_df = make_annual_yields_df(
        spark, 140, 110, 50, others=[*non_peer_rows, ("S", 5.0, False, True, 2021)]
    )
    benchmark_df = make_df(
        spark, [(2020, 24, 100.0, 20.0, 100.0, 40.0)], BENCHMARK_SCHEMA
    )
    columns = (
        "per_cow_zscore",
        "per_cow_modified_zscore",
        "productivity_rank",
        "per_cow_percentile",
    )
    assert collect_ranking(
        annual_df, *columns, "is_productivity_outlier", benchmark=benchmark_df
    ) == [
        pytest.approx((2.0, 0.6745, 1, 1.0, True)),
        pytest.approx((0.5, 0.168625, 2, 0.5, False)),
        pytest.approx((-2.5, -0.843125, 3, 0.0, True)),
    ]


def test_benchmark_medians_are_interpolated(spark):
    assert collect_rows(peer_benchmark(make_annual_yields_df(spark, 1, 2, 4, 9))) == [
        pytest.approx((2020, 4, 4, 3.559026, 3, 1.5))
    ]


def test_tied_leaders_share_rank_and_stay_below_top_percentile(spark):
    columns = ("productivity_rank", "per_cow_percentile", "per_cow_modified_zscore")
    ranking = collect_ranking(make_annual_yields_df(spark, 9, 9, 5), *columns)
    assert ranking == [(1, 0.5, None), (1, 0.5, None), (3, 0.0, None)]


def test_peers_at_exactly_two_standard_deviations_are_outliers(spark):
    annual_df = make_annual_yields_df(spark, 23998.3, 24002.3, *[24000.3] * 7)
    assert (
        collect_ranking(annual_df, "is_productivity_outlier")
        == [(True,)] * 2 + [(False,)] * 7
    )


def test_large_group_of_equal_peers_has_zero_stddev(spark, tiny_tasks):
    annual_df = make_annual_yields_df(spark, *[0.1] * 27)
    assert (
        collect_ranking(
            annual_df, "stddev_milk_per_cow_lb", "per_cow_zscore", "productivity_rank"
        )
        == [(0, None, 1)] * 27
    )


def test_single_peer_has_null_zscore_and_outlier_flag(spark):
    columns = (
        "productivity_rank",
        "per_cow_percentile",
        "per_cow_zscore",
        "is_productivity_outlier",
    )
    assert collect_ranking(make_annual_yields_df(spark, 7), *columns) == [
        (1, 0.0, None, None)
    ]


def test_missing_month_shifts_row_based_lags(spark):
    production_rows = make_monthly_rows(
        "A", 2020, [10, 20, 1, 1, 1, ..., 1, 1, 1, 1, 1, 1, 30, 40]
    )
    trends_df = (
        make_relations(spark, production=production_rows)["production_trends"]
        .filter("year = 2021")
        .orderBy("month_date")
    )
    assert collect_rows(trends_df, "production_lb_yoy", "production_yoy_pct") == [
        (None, None),
        (30.0, 3.0),
    ]


def test_suppressed_month_is_skipped_in_sums_but_counts_toward_complete_year(spark):
    relations = make_relations(
        spark, per_cow=make_monthly_rows("OT", 2020, [10] * 11 + ["(D)"])
    )
    assert_same_rows(
        relations["production_trends"].select("rolling_12m_milk_per_cow_lb"),
        [(None,)] * 11 + [(110.0,)],
    )
    assert collect_rows(
        relations["productivity_ranking"], "state_alpha", "annual_milk_per_cow_lb"
    ) == [("OT", 110.0)]


def test_state_with_two_names_produces_two_panel_rows(spark):
    production = make_monthly_rows("A", 2020, [8], state_name="OLD")
    inventory = make_monthly_rows("A", 2020, [2], state_name="NEW")
    panel_df = make_relations(spark, production=production, inventory=inventory)[
        "monthly_panel"
    ]
    expected = [("OLD", 8.0, 2.0), ("NEW", 8.0, 2.0)]
    assert_same_rows(
        panel_df.select("state_name", "milk_production_lb", "milk_cow_head"), expected
    )


def test_direct_annual_rollup_matches_rollup_of_monthly_panel(spark, messy_dir):
    relations = derive_relations(spark, messy_dir)
    assert_same_rows(
        relations["annual_panel"], annual_panel(relations["monthly_panel"])
    )


def test_annual_totals_match_monthly_totals(spark, messy_dir):
    relations = derive_relations(spark, messy_dir)
    annual_totals_df = (
        relations["annual_panel"]
        .groupBy("year")
        .sum("annual_production_lb", "annual_milk_per_cow_lb")
    )
    assert_same_rows(
        annual_totals_df,
        relations["monthly_panel"]
        .groupBy("year")
        .sum("milk_production_lb", "milk_per_cow_lb"),
    )


@pytest.mark.parametrize("mart", ["production_trends", "herd_consolidation"])
def test_marts_are_independent_of_row_order_and_partitioning(spark, messy_dir, mart):
    shuffled_relations = derive_relations(
        spark,
        messy_dir,
        narrow=lambda df: df.repartition(5, "value").sortWithinPartitions("value"),
    )
    assert_same_rows(shuffled_relations[mart], derive_relations(spark, messy_dir)[mart])


def test_annual_rollup_aggregates_eight_billion_row_fanout_from_counts(spark):
    rows_by_series = {
        "production": make_monthly_rows("A", 2020, [3]) * 2000,
        "inventory": make_monthly_rows("A", 2020, [5]) * 2000,
    }
    annual_df = make_relations(
        spark, **rows_by_series, per_cow=make_monthly_rows("A", 2020, ["(D)"]) * 2000
    )["annual_panel"]
    columns = (
        "months_reported",
        "annual_production_lb",
        "annual_milk_per_cow_lb",
        "avg_milk_cow_head",
    )
    assert collect_rows(annual_df, *columns) == [(8 * 10**9, 24e9, None, 5.0)]


def test_index_uses_first_row_as_baseline_and_movers_sort_nulls_last(spark):
    counts_by_state = {
        "A": ["(D)", 150],
        "B": [200, 160],
        "C": [200, 120],
        "D": [0, 150],
        "OT": [9, 1],
        "US": [900, 600],
    }
    herd_rows = [
        row
        for state, counts in counts_by_state.items()
        for row in make_herd_rows(state, 2018, counts)
    ]
    mart_df = make_relations(
        spark, herds=herd_rows, inventory=make_monthly_rows("US", 2019, [6000])
    )["herd_consolidation"]
    movers = collect_rows(
        reports.consolidation_movers(mart_df), "state_alpha", "herds_index_2015"
    )
    assert movers == [("C", 60.0), ("B", 80.0), ("A", None), ("D", None)]
    assert collect_rows(reports.national_herd_series(mart_df)) == [
        (2018, 900.0, None),
        (2019, 600.0, 10.0),
    ]
    assert reports.consolidation_movers(
        mart_df.filter("is_us_total OR year = 2018")
    ).isEmpty()


def test_leaderboard_returns_latest_year_in_rank_order(spark):
    annual_df = make_annual_yields_df(
        spark, 40, 90, 70, others=[("GONE", 99.0, False, True, 2019)]
    )
    leaderboard_df = reports.latest_leaderboard(
        productivity_ranking(annual_df, peer_benchmark(annual_df))
    )
    assert collect_rows(leaderboard_df, "state_alpha", "productivity_rank") == [
        ("P1", 1),
        ("P2", 2),
        ("P0", 3),
    ]


def test_kpi_cards_require_twelve_national_months_and_herd_count(spark):
    production_rows = make_monthly_rows("US", 2020, [200_000_000] * 12)
    relations = make_relations(
        spark, production=production_rows, herds=make_herd_rows("US", 2019, [24810])
    )
    trends_df = relations["production_trends"]
    consolidation_df = relations["herd_consolidation"]
    assert collect_rows(
        reports.build_kpi_cards(reports.kpi_snapshot(trends_df, consolidation_df))
    ) == [
        ("trailing_production", "2.4B lb", "Dec 2020", None),
        ("trailing_yield", "— lb", "Dec 2020", None),
        ("production_change", "—", "Dec 2020", None),
        ("licensed_herds", "24,810", "2019", "—"),
    ]
    assert reports.kpi_snapshot(
        trends_df.filter("month_num < 12"), consolidation_df
    ).isEmpty()
    assert reports.kpi_snapshot(trends_df, consolidation_df.limit(0)).isEmpty()


def test_yield_and_herd_size_bounds_are_inclusive(spark):
    yields_df = make_df(
        spark,
        [(value,) for value in (1199.0, 1200.0, 2600.0, 2601.0, None)],
        "milk_per_cow_lb double",
    )
    herd_sizes_df = make_df(
        spark,
        [(value,) for value in (0.0, 1.0, 5000.0, 5001.0, None)],
        "cows_per_herd double",
    )
    assert collect_rows(check_yield_band().offenders(yields_df)) == [
        (1199.0,),
        (2601.0,),
    ]
    assert collect_rows(check_herd_size().offenders(herd_sizes_df)) == [
        (0.0,),
        (5001.0,),
    ]


def test_reconciliation_fails_outside_tolerance_and_on_zero_total(spark):
    production_rows = make_monthly_rows(
        "A", 2020, [89, 90, 100, 101, 5, 5]
    ) + make_monthly_rows("US", 2020, [100] * 4 + [0, ..., 100])
    violations_df = check_reconciliation().offenders(
        make_relations(spark, production=production_rows)["monthly_panel"]
    )
    expected = [
        (date(2020, 1, 1), 0.89),
        (date(2020, 4, 1), 1.01),
        (date(2020, 5, 1), None),
    ]
    assert_same_rows(violations_df.select("month_date", "coverage_ratio"), expected)
