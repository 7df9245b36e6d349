"""Additional analyses and models for the four dairy series."""

from pyspark.sql import DataFrame, SparkSession

from milkshed.jobs.tables import derive_relations
from milkshed.plans import estimates, production, productivity
from milkshed.plans.relations import INTERMEDIATE
from milkshed.sources.inputs import read_input
from milkshed.sources.warehouse import Warehouse


def calendar_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute production trends on a complete calendar, so gaps and duplicates cannot shift lags or sums."""
    return production.calendar_trends(read_input(spark, data_dir, "raw_production"))


def quarterly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine monthly and quarterly reporters into one quarterly panel, including states dropped in staging."""
    return production.build_quarterly_panel(
        read_input(spark, data_dir, "raw_production")
    )


def growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each state's year-over-year production change into cow inventory and yield effects."""
    production_df, inventory_df = (
        read_input(spark, data_dir, name)
        for name in ("raw_production", "raw_inventory")
    )
    return production.growth_decomposition(production_df, inventory_df)


def major_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by annual production and flag the top producers that together account for 95 percent of it."""
    return production.major_producers(read_input(spark, data_dir, "raw_production"))


def production_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual production concentration across states: top share, Herfindahl index and Gini coefficient."""
    return production.compute_concentration(major_producers(spark, data_dir))


def score_against_prior_benchmark(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score each state-year against the previous year's stored benchmark.

    An existing benchmark table is used as is. If the warehouse has none, one is written first.
    """
    relations = derive_relations(spark, data_dir)
    benchmark_table = Warehouse(spark, warehouse_dir).table(
        INTERMEDIATE, "peer_benchmark"
    )
    if not benchmark_table.exists():
        benchmark_table.replace(relations["peer_benchmark"])
    return productivity.score_against_prior_year(
        relations["annual_panel"], benchmark_table.read()
    )


def monthly_robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yield outliers among each month's peers by modified z-score, without requiring a full year of data."""
    return productivity.find_monthly_outliers(read_input(spark, data_dir, "raw_yield"))


def rank_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's annual rank changes and how long it remains an outlier."""
    return productivity.rank_mobility(
        derive_relations(spark, data_dir)["productivity_ranking"]
    )


def seasonally_adjusted_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonally adjusted monthly milk per cow for each state."""
    return productivity.adjust_for_seasonality(read_input(spark, data_dir, "raw_yield"))


def yield_by_herd_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize milk per cow by herd-size class and year."""
    relations = derive_relations(spark, data_dir)
    return productivity.yield_by_herd_size(
        relations["productivity_ranking"], relations["herd_counts"]
    )


def clipped_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual benchmarks with iterative outlier removal, exposing outliers masked by larger ones."""
    return estimates.compute_clipped_benchmark(
        derive_relations(spark, data_dir)["annual_panel"]
    )


def coverage_adjusted_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust yields for coverage so that states reporting in different months are comparable."""
    return estimates.coverage_adjusted_yield(read_input(spark, data_dir, "raw_yield"))


def herd_decline_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential trend to each state's licensed herd count and project it five years ahead."""
    return estimates.estimate_herd_decline(read_input(spark, data_dir, "raw_herds"))


def forecast_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a twelve-month production forecast per state against holdout actuals and prior-year values."""
    return estimates.backtest_production(read_input(spark, data_dir, "raw_production"))


def production_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next twelve months of production per state with the model ``forecast_production`` backtests."""
    return estimates.production_outlook(read_input(spark, data_dir, "raw_production"))


def impute_suppressed_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed monthly yields, along with a holdout set of known yields for evaluation."""
    return estimates.impute_yield(read_input(spark, data_dir, "raw_yield"))


def disaggregate_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly production for states that report quarterly, preserving the published quarterly totals."""
    return estimates.split_quarters(read_input(spark, data_dir, "raw_production"))


def cluster_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster states into five peer groups by yield level and seasonal profile."""
    return estimates.peer_groups(read_input(spark, data_dir, "raw_yield"))


def detect_series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the month and size of persistent level shifts, such as rebasings, in each state's cow inventory."""
    return estimates.detect_inventory_breaks(
        read_input(spark, data_dir, "raw_inventory")
    )
