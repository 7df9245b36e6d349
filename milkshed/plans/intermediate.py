"""The intermediate layer: staged series combined into panels, and the yearly peer benchmark."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from milkshed.operators.filters import filter_eligible_peers, flag_rollup_rows
from milkshed.operators.groups import Grouping, Groups, max_group_rows
from milkshed.operators.joins import union_by_name
from milkshed.operators.panel import (
    align_series,
    enrich_ratio,
    pack_months,
    period_completeness_aggs,
    rollup_period,
)
from milkshed.operators.peers import compute_peer_statistics
from milkshed.schemas import STATE
from milkshed.series import MONTHLY_SERIES

ANNUAL_YIELD = "annual_milk_per_cow_lb"
MONTHLY_MEASURES = tuple(series.measure for series in MONTHLY_SERIES)


def find_skewed_states(*staged_dfs: DataFrame) -> Grouping:
    """Find the states whose monthly panel row count exceeds the per-task limit.

    Each month fans out to its number of name and FIPS code variants times each series' row count. Unless a cheap
    upper bound rules out skew for all states, exact sizes are computed from counts, shuffled as one row per series
    and state-year. The upper bound also determines how many tasks the non-skewed states need.
    """
    tagged_df = union_by_name(
        df.selectExpr(*STATE, "year", "month_num", f"{series_idx} AS axis")
        for series_idx, df in enumerate(staged_dfs)
    )
    count_exprs = {
        f"rows{series_idx}": f"count_if(axis = {series_idx})"
        for series_idx in range(len(staged_dfs))
    }
    row_limit = max_group_rows(tagged_df.sparkSession)
    bounds_df = _estimate_max_panel_rows(tagged_df, count_exprs)
    num_skew_candidates, capped_row_total = bounds_df.selectExpr(
        f"count_if(row_count > {row_limit})", f"sum(least(row_count, {row_limit}))"
    ).first()
    # Each series is shuffled as separate rows, and none has more rows than the panel.
    non_skewed_total = len(staged_dfs) * (capped_row_total or 0)
    if not num_skew_candidates:
        return Grouping(["state_alpha"], ordinary_total=non_skewed_total)

    def build_row_count_sql(month: int) -> str:
        factors = [f"greatest(sum({name}[{month - 1}]), 1)" for name in count_exprs]
        return " * ".join([f"double(sum(getbit(reported, {month})))", *factors])

    by_state_year = pack_months(tagged_df, [*STATE, "year"], count_exprs).groupBy(
        "state_alpha", "year"
    )
    yearly_counts_df = by_state_year.agg(
        expr(f"{' + '.join(map(build_row_count_sql, range(1, 13)))} AS year_rows")
    )
    state_counts_df = yearly_counts_df.groupBy("state_alpha").agg(
        F.sum("year_rows").alias("row_count")
    )
    return replace(
        Grouping.from_counts(state_counts_df, ["state_alpha"]),
        ordinary_total=non_skewed_total,
    )


def _estimate_max_panel_rows(
    tagged_df: DataFrame, count_exprs: Mapping[str, str]
) -> DataFrame:
    """Return an upper bound on each state's panel rows, assuming all of a year's duplicates fall in one month."""
    count_aggs = [f"{sql} AS {name}" for name, sql in count_exprs.items()]
    month_mask_aggs = [
        f"bit_or(shiftleft(int(axis = {series_idx}), month_num)) AS {name}_in"
        for series_idx, name in enumerate(count_exprs)
    ]
    variants_df = tagged_df.groupBy(*STATE, "year").agg(
        *map(expr, count_aggs + month_mask_aggs)
    )
    max_fanout_sql = " * ".join(
        f"(1D + sum({name}) - bit_count(bit_or({name}_in)))" for name in count_exprs
    )
    yearly_bounds_df = variants_df.groupBy("state_alpha", "year").agg(
        expr(f"count(*) * (11 + {max_fanout_sql}) AS year_rows")
    )
    return yearly_bounds_df.groupBy("state_alpha").agg(
        F.sum("year_rows").alias("row_count")
    )


def monthly_panel(
    production: DataFrame,
    per_cow: DataFrame,
    inventory: DataFrame,
    states: Grouping | Groups | None = None,
) -> DataFrame:
    """Combine the three staged monthly series, keeping every state and month present in any of them.

    Series are joined on month and state code, never on state name or FIPS code. Duplicate rows and
    conflicting names deliberately fan out so that the key checks report them. Pass a precomputed
    ``find_skewed_states`` result as ``states`` to avoid recomputing it.
    """
    staged_dfs = (production, per_cow, inventory)
    selected_cols = {*STATE, "month_date", *MONTHLY_MEASURES, "_serial"}
    panel_df = align_series(
        [
            df.select([name for name in df.columns if name in selected_cols])
            for df in staged_dfs
        ],
        keys=["state_alpha", "month_date"],
        attributes=["state_name", "state_fips"],
        sized=states or find_skewed_states(*staged_dfs),
    )
    date_exprs = (
        "month_date",
        "month(month_date) AS month_num",
        "year(month_date) AS year",
    )
    return flag_rollup_rows(panel_df).selectExpr(
        *STATE, *date_exprs, "is_us_total", *MONTHLY_MEASURES
    )


def annual_panel(panel: DataFrame) -> DataFrame:
    """Aggregate the monthly panel by state and year.

    Yield is summed, like production, giving pounds per cow per year. A year is complete if it
    has exactly twelve panel rows, even if some of their values are suppressed.
    """
    return rollup_period(
        panel,
        keys=[*STATE, "year", "is_us_total"],
        sums={
            "annual_production_lb": "milk_production_lb",
            ANNUAL_YIELD: "milk_per_cow_lb",
        },
        means={"avg_milk_cow_head": "milk_cow_head"},
        others=period_completeness_aggs("months_reported", "is_complete_year"),
    )


def filter_yield_peers(annual: DataFrame) -> DataFrame:
    """Filter the annual panel to rows eligible for benchmarking and ranking."""
    return filter_eligible_peers(annual, ANNUAL_YIELD)


def peer_benchmark(annual: DataFrame) -> DataFrame:
    """Return yearly summary statistics of annual milk per cow across eligible peers."""
    peers_df = filter_yield_peers(annual)
    stats_df = compute_peer_statistics(
        peers_df, Grouping.measure(peers_df, ["year"]), ANNUAL_YIELD
    )
    stat_exprs = [
        f"{name} AS {name}_milk_per_cow_lb"
        for name in ("mean", "stddev", "median", "mad")
    ]
    return stats_df.selectExpr("year", "n_peers AS n_states", *stat_exprs)


def herd_counts(herds: DataFrame, annual: DataFrame) -> DataFrame:
    """Enrich each staged herd count with that year's average cow inventory, if available, and cows per herd."""
    counts_df = herds.selectExpr(
        *STATE, "year", "is_us_total", "is_other_states", "licensed_herds"
    )
    return enrich_ratio(
        counts_df,
        annual,
        ["state_alpha", "year"],
        "avg_milk_cow_head",
        "licensed_herds",
        name="cows_per_herd",
    )
