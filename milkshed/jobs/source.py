"""Jobs that profile and analyze every series in the bulk source table."""

from pyspark.sql import DataFrame, SparkSession

from milkshed.plans import observations, profiling
from milkshed.sources.inputs import read_input
from milkshed.sources.warehouse import Warehouse

PROFILES_LAYER = "profiles"


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "observations")


def profile_series(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile each series' rows, years, states, periods and units, and store its states in a separate table."""
    source_df = _read_observations(spark, data_dir)
    states_df = Warehouse(spark, warehouse_dir).publish_table(
        profiling.get_series_states(source_df), PROFILES_LAYER, "series_states"
    )
    return profiling.series_profile(source_df, states_df)


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of series, states and areas per subject group, by year and overall."""
    return profiling.estimate_coverage(_read_observations(spark, data_dir))


def value_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric, suppressed, blank and unparseable values in each series."""
    return profiling.count_value_types(_read_observations(spark, data_dir))


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid monthly and annual value for each series and area."""
    return observations.get_latest_values(_read_observations(spark, data_dir))


def series_annual_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each monthly series by year, with sums, means and completeness."""
    return observations.build_annual_rollup(_read_observations(spark, data_dir))


def series_baseline_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year change and a base-100 index for each annual series and area."""
    return observations.build_annual_index(_read_observations(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sum of state values with the national total for each additive series and period."""
    return observations.compute_national_coverage(_read_observations(spark, data_dir))


def county_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's share of its state total and check that the counties reconcile with that total."""
    return observations.compute_county_shares(_read_observations(spark, data_dir))


def county_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank each county within its state, per series and year."""
    return observations.rank_counties(_read_observations(spark, data_dir))


def approx_county_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's approximate nationwide percentile, per series and year."""
    return observations.compute_approx_county_percentile(
        _read_observations(spark, data_dir)
    )


def approx_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and MAD for each series, level and period."""
    return observations.compute_approx_benchmark(_read_observations(spark, data_dir))


def census_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the regular estimates with the census values for each cell that has both."""
    return observations.census_comparison(_read_observations(spark, data_dir))
