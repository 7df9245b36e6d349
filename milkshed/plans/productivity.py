"""Milk-per-cow analyses based on the productivity ranking or on monthly yields."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    median,
    min_by,
    month,
    when,
    year,
)

from milkshed.functions.measures import (
    MODIFIED_ZSCORE_THRESHOLD,
    is_outlier,
    modified_zscore,
    safe_ratio,
)
from milkshed.operators.groups import Grouping, Groups
from milkshed.operators.joins import join_null_safe
from milkshed.operators.peers import add_group_median, add_peer_mad
from milkshed.plans.intermediate import ANNUAL_YIELD, filter_yield_peers
from milkshed.plans.marts import score_yields
from milkshed.plans.production import prior_year_value
from milkshed.plans.staging import aggregate_monthly_values, stage_series
from milkshed.schemas import STATE
from milkshed.series import YIELD
from milkshed.sources.folders import materialize

# Minimum cows per herd for the medium and large size classes.
MEDIUM_HERD, LARGE_HERD = 100, 500


def score_against_prior_year(
    annual_df: DataFrame, benchmark_df: DataFrame
) -> DataFrame:
    """Score peers against the prior year's benchmark, which is independent of the values being scored."""
    prior_benchmark_df = benchmark_df.withColumns(
        {"benchmark_year": col("year"), "year": col("year") + 1}
    )
    return score_yields(filter_yield_peers(annual_df), prior_benchmark_df).select(
        *STATE,
        "year",
        "benchmark_year",
        ANNUAL_YIELD,
        "per_cow_zscore",
        "per_cow_modified_zscore",
        is_outlier("per_cow_zscore").alias("is_outlier"),
        is_outlier("per_cow_modified_zscore", MODIFIED_ZSCORE_THRESHOLD).alias(
            "is_robust_outlier"
        ),
    )


def find_monthly_outliers(
    per_cow_df: DataFrame, threshold: float = MODIFIED_ZSCORE_THRESHOLD
) -> DataFrame:
    """Return monthly yields whose modified z-score across that month's states reaches ``threshold``."""
    peers_df = aggregate_monthly_values({YIELD: per_cow_df}, members_only=True).filter(
        "milk_per_cow_lb IS NOT NULL"
    )

    def add_monthly_stats(df: DataFrame, month_groups: Groups) -> DataFrame:
        return month_groups.with_aggregates(
            add_peer_mad(df, month_groups, "milk_per_cow_lb"), {"n_states": count("*")}
        )

    stats_df = Grouping.measure(stage_series(per_cow_df, YIELD), ["month_date"]).apply(
        peers_df, add_monthly_stats
    )
    scored_df = stats_df.selectExpr(
        *peers_df.columns, "n_states", "median AS median_lb", "mad AS mad_lb"
    )
    scored_df = scored_df.withColumn(
        "modified_zscore", modified_zscore("milk_per_cow_lb", "median_lb", "mad_lb")
    )
    return scored_df.filter(is_outlier("modified_zscore", threshold))


def rank_mobility(ranking_df: DataFrame) -> DataFrame:
    """Return each state's annual rank, year-over-year rank change, best rank to date and outlier streak."""
    deduplicated_df = ranking_df.groupBy("state_alpha", "year").agg(
        F.min("productivity_rank").alias("productivity_rank"),
        min_by("per_cow_percentile", "productivity_rank").alias("per_cow_percentile"),
        min_by("is_productivity_outlier", "productivity_rank").alias("is_outlier"),
    )
    with_prior_df = deduplicated_df.withColumns(
        {
            "prior_rank": prior_year_value("productivity_rank", "state_alpha"),
            "was_outlier": prior_year_value("is_outlier", "state_alpha"),
        }
    )
    running_window = "OVER (PARTITION BY state_alpha ORDER BY year)"
    return with_prior_df.selectExpr(
        "state_alpha",
        "year",
        "productivity_rank",
        "per_cow_percentile",
        "prior_rank",
        "prior_rank - productivity_rank AS places_gained",
        f"min(productivity_rank) {running_window} AS best_rank_so_far",
        f"IF(is_outlier, year - max(IF(was_outlier, NULL, year)) {running_window} + 1, 0L) AS outlier_streak",
    )


def adjust_for_seasonality(per_cow_df: DataFrame) -> DataFrame:
    """Divide monthly yields by the state's seasonal factor.

    The factor is the median ratio of the month's yield to the annual mean, over the state's years
    with twelve positive yields. It is null for a state with no such year.
    """
    monthly_df = aggregate_monthly_values({YIELD: per_cow_df}).filter(
        "milk_per_cow_lb IS NOT NULL"
    )
    year_window = Window.partitionBy("state_alpha", year("month_date"))
    is_full_year = count_if(col("milk_per_cow_lb") > 0).over(year_window) == 12
    ratio = when(
        is_full_year,
        safe_ratio("milk_per_cow_lb", avg("milk_per_cow_lb").over(year_window)),
    )
    factor = median("ratio").over(
        Window.partitionBy("state_alpha", month("month_date"))
    )
    factors_df = (
        monthly_df.withColumn("ratio", ratio)
        .withColumn("seasonal_factor", factor)
        .drop("ratio")
    )
    return factors_df.withColumn(
        "adjusted_lb", safe_ratio("milk_per_cow_lb", "seasonal_factor")
    )


def yield_by_herd_size(ranking_df: DataFrame, consolidation_df: DataFrame) -> DataFrame:
    """Aggregate the ranked states' yields by year and herd size class."""
    herd_sizes_df = consolidation_df.groupBy("state_alpha", "year").agg(
        F.max("cows_per_herd").alias("herd_size")
    )
    size_class_expr = f"""CASE WHEN herd_size IS NULL THEN 'unknown' WHEN herd_size < {MEDIUM_HERD} THEN 'small'
        WHEN herd_size < {LARGE_HERD} THEN 'medium' ELSE 'large' END AS size_class"""
    joined_df = join_null_safe(
        ranking_df, herd_sizes_df, ["state_alpha", "year"], "left"
    )
    measure_cols = (ANNUAL_YIELD, "per_cow_percentile", "is_productivity_outlier")
    joined_df = materialize(
        joined_df.selectExpr("year", size_class_expr, *measure_cols)
    )

    def aggregate_size_classes(df: DataFrame, size_groups: Groups) -> DataFrame:
        grouped = add_group_median(df, size_groups, ANNUAL_YIELD).groupBy(
            *size_groups.keys
        )
        return grouped.agg(
            count("*").alias("n_states"),
            count_if("is_productivity_outlier").alias("outlier_states"),
            avg(ANNUAL_YIELD).alias("mean_milk_per_cow_lb"),
            F.max("median").alias("median_milk_per_cow_lb"),
            avg("per_cow_percentile").alias("mean_percentile"),
        )

    return Grouping.measure(joined_df, ["year", "size_class"]).apply(
        joined_df, aggregate_size_classes
    )
