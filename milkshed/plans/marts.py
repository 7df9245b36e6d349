"""Mart models for production trends, productivity rankings and herd consolidation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, broadcast, col

from milkshed.functions.measures import (
    ZSCORE_THRESHOLD,
    is_outlier,
    modified_zscore,
    zscore,
)
from milkshed.operators.groups import Grouping, Groups
from milkshed.operators.peers import attach_benchmark, add_peer_rank
from milkshed.operators.trends import (
    baseline_index,
    period_change,
    rolling_sum,
    seasonal_change,
    with_trends,
)
from milkshed.plans.intermediate import (
    ANNUAL_YIELD,
    MONTHLY_MEASURES,
    filter_yield_peers,
)
from milkshed.schemas import STATE


def _deterministic_sort_order(period_col: str, *measure_cols: str) -> list[Column]:
    """Return a sort order by period, with the other columns as tiebreakers so duplicates sort deterministically."""
    return [
        asc(period_col),
        *map(asc_nulls_last, ("state_name", "state_fips", *measure_cols)),
    ]


def production_trends(
    panel: DataFrame, states: Grouping | Groups | None = None
) -> DataFrame:
    """Add year-over-year changes (12-row lag) and 12-row rolling sums to the monthly panel.

    Columns ending in ``_pct`` are fractions. ``states`` is an optional precomputed grouping that
    identifies skewed states (those with long histories).
    """
    production_col = "milk_production_lb"
    per_cow_col = "milk_per_cow_lb"
    trend_exprs = {
        "production_lb_yoy": seasonal_change(production_col),
        "production_yoy_pct": seasonal_change(production_col, relative=True),
        "per_cow_lb_yoy": seasonal_change(per_cow_col),
        "per_cow_yoy_pct": seasonal_change(per_cow_col, relative=True),
        "rolling_12m_production_lb": rolling_sum(production_col),
        "rolling_12m_milk_per_cow_lb": rolling_sum(per_cow_col),
    }
    states = states or Grouping.measure(panel, ["state_alpha"])
    return with_trends(
        panel,
        states,
        _deterministic_sort_order("month_date", *MONTHLY_MEASURES),
        trend_exprs,
    )


def score_yields(peers_df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Join peers to the benchmark on ``year`` and add standard and modified z-scores."""
    score_exprs = {
        "per_cow_zscore": zscore(
            ANNUAL_YIELD, "mean_milk_per_cow_lb", "stddev_milk_per_cow_lb"
        ),
        "per_cow_modified_zscore": modified_zscore(
            ANNUAL_YIELD, "median_milk_per_cow_lb", "mad_milk_per_cow_lb"
        ),
    }
    # The benchmark has one row per year, so it stays small enough to broadcast at any scale.
    return attach_benchmark(peers_df, broadcast(benchmark), ["year"]).withColumns(
        score_exprs
    )


def productivity_ranking(
    annual: DataFrame, benchmark: DataFrame, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Rank each year's peers, score them against the benchmark and flag outliers at the z-score ``threshold``."""
    peers_df = filter_yield_peers(annual).selectExpr(
        *STATE, "year", ANNUAL_YIELD, "annual_production_lb", "avg_milk_cow_head"
    )
    year_grouping = Grouping.measure(peers_df, ["year"])
    ranked_df = year_grouping.apply(
        peers_df, lambda df, groups: add_peer_rank(df, groups, ANNUAL_YIELD)
    )
    ranking_exprs = {
        "productivity_rank": col("peer_rank"),
        "per_cow_percentile": col("peer_percentile"),
        "is_productivity_outlier": is_outlier("per_cow_zscore", threshold),
    }
    return (
        score_yields(ranked_df, benchmark)
        .withColumns(ranking_exprs)
        .drop("peer_rank", "peer_percentile")
    )


def herd_consolidation(counts: DataFrame) -> DataFrame:
    """Add changes from the previous row and an index relative to each state's first row to the herd counts.

    The index is named for 2015, the first year of data; a state that starts later has a later base year.
    """
    trend_exprs = {
        "licensed_herds_yoy": period_change("licensed_herds"),
        "licensed_herds_yoy_pct": period_change("licensed_herds", relative=True),
        "cows_per_herd_yoy_pct": period_change("cows_per_herd", relative=True),
        "herds_index_2015": baseline_index("licensed_herds"),
    }
    sort_order = _deterministic_sort_order(
        "year", "licensed_herds", "avg_milk_cow_head"
    )
    return with_trends(
        counts, Grouping.measure(counts, ["state_alpha"]), sort_order, trend_exprs
    )
