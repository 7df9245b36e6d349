"""The warehouse's rollups, trends, rankings and reconciliations, applied to every series in the bulk source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    when,
)

from milkshed.functions.measures import is_outlier, relative_change, safe_ratio
from milkshed.functions.parsing import month_start, parse_number, period_to_month
from milkshed.operators.filters import filter_annual_grain, filter_monthly_grain
from milkshed.operators.groups import Grouping, SlicedGroups
from milkshed.operators.joins import join_null_safe
from milkshed.operators.latest import latest_observation
from milkshed.operators.panel import period_completeness_aggs, rollup_period
from milkshed.operators.peers import (
    add_approx_peer_percentile,
    compute_approx_peer_statistics,
    score_peers,
)
from milkshed.operators.reconcile import in_coverage_band
from milkshed.operators.trends import (
    baseline_index,
    lagged_value,
    first,
    period_change,
    with_trends,
)
from milkshed.schemas import PERIOD_COLUMN
from milkshed.series import (
    CENSUS,
    MONTHS,
    NATIONAL_TOTAL,
    OTHER_STATES,
    SURVEY_PROGRAMME,
    ANNUAL_PERIOD,
)
from milkshed.sources.folders import materialize

# County codes are unique only within a state, and null is treated as a distinct key value.
AREA_COLUMNS = ("agg_level_desc", "state_alpha", "county_code")
SERIES_AREA_KEY = ("short_desc", *AREA_COLUMNS)
SOURCE_CELL_KEY = (*SERIES_AREA_KEY, "year", PERIOD_COLUMN)
COUNTY_YEAR_KEY = ("short_desc", "state_alpha", "county_code", "year")

# A series label containing a slash denotes a rate, which is not additive across areas.
_IS_ADDITIVE = "NOT contains(short_desc, '/')"
_IS_COUNTY = "agg_level_desc = 'COUNTY' AND county_code IS NOT NULL"
_IS_STATE = "agg_level_desc = 'STATE' AND county_code IS NULL"


def current_cells(
    observations_df: DataFrame, programme: str = SURVEY_PROGRAMME
) -> DataFrame:
    """Deduplicate a source programme's observations to one row per cell, with its current ``number``.

    Keeps the value from the cell's latest load, even if it is null. Ties resolve to the greatest value.
    """
    parsed_df = observations_df.filter(col("source_desc") == programme).withColumn(
        "number", parse_number("value")
    )
    return latest_observation(parsed_df, SOURCE_CELL_KEY, ["load_time", "number"]).drop(
        "load_time"
    )


def get_latest_values(observations_df: DataFrame) -> DataFrame:
    """Return the latest non-null value per series, area and grain (monthly or annual).

    A value is stale if another area at the same aggregation level has a newer one.
    """
    cells_df = current_cells(
        observations_df.filter(col(PERIOD_COLUMN).isin(*MONTHS, ANNUAL_PERIOD))
    )
    dated_df = cells_df.filter("number IS NOT NULL").withColumns(
        {
            "grain": when(col(PERIOD_COLUMN) == ANNUAL_PERIOD, "year").otherwise(
                "month"
            ),
            "period_start": month_start(
                "year", coalesce(period_to_month(PERIOD_COLUMN), lit(1))
            ),
        }
    )
    latest_df = materialize(
        dated_df.groupBy(*SERIES_AREA_KEY, "grain").agg(
            F.max("period_start").alias("period_start"),
            max_by("number", "period_start").alias("latest_value"),
        )
    )
    level_groups = SlicedGroups(["short_desc", "agg_level_desc", "grain"])
    with_max_period_df = level_groups.with_aggregates(
        latest_df, {"frontier": F.max("period_start")}
    )
    return with_max_period_df.withColumn(
        "is_stale", expr("period_start < frontier")
    ).drop("frontier")


def build_annual_rollup(observations_df: DataFrame) -> DataFrame:
    """Roll up every monthly series by area and year, with its sum, mean and completeness metrics."""
    annual_df = rollup_period(
        current_cells(filter_monthly_grain(observations_df)),
        keys=[*SERIES_AREA_KEY, "year"],
        sums={"annual_sum": "number"},
        means={"monthly_mean": "number"},
        others=[
            *period_completeness_aggs("months_reported", "is_complete_year"),
            count("number").alias("months_with_number"),
        ],
    )
    completeness_cols = ("months_reported", "months_with_number", "is_complete_year")
    return annual_df.selectExpr(
        *SERIES_AREA_KEY, "year", *completeness_cols, "annual_sum", "monthly_mean"
    )


def build_annual_index(observations_df: DataFrame) -> DataFrame:
    """Compute the change from the previous available year and a base-100 index per annual series and area."""
    cells_df = current_cells(filter_annual_grain(observations_df))
    trend_exprs = {
        "prior_year": lagged_value("year"),
        "change_pct": period_change("annual_value", relative=True),
        "base_year": first("year"),
        "base_index": baseline_index("annual_value"),
    }
    values_df = cells_df.selectExpr(*SERIES_AREA_KEY, "year", "number AS annual_value")
    return with_trends(
        values_df, Grouping.bounded(*SERIES_AREA_KEY), ["year"], trend_exprs
    )


def compute_national_coverage(observations_df: DataFrame) -> DataFrame:
    """Reconcile the sum of states against the national total for each additive series and period that has both."""
    predicate = f"{_IS_ADDITIVE} AND {PERIOD_COLUMN} IS NOT NULL AND agg_level_desc IN ('STATE', 'NATIONAL')"
    state_value = expr("IF(agg_level_desc = 'STATE', number, NULL)")
    totals_df = (
        current_cells(observations_df.filter(predicate))
        .groupBy("short_desc", "year", PERIOD_COLUMN)
        .agg(
            count(state_value).alias("state_cells"),
            F.sum(state_value).alias("states_sum"),
            expr(
                "max(IF(agg_level_desc = 'NATIONAL', number, NULL)) AS national_value"
            ),
        )
        .filter("state_cells > 0 AND national_value IS NOT NULL")
    )
    ratio = safe_ratio("states_sum", "national_value")
    return totals_df.withColumns(
        {
            "coverage_ratio": ratio,
            "in_band": coalesce(in_coverage_band(ratio), lit(False)),
        }
    )


def compute_county_shares(observations_df: DataFrame) -> DataFrame:
    """Compute each county's share of its state's published annual total, and whether the county sum reconciles."""
    filtered_df = filter_annual_grain(observations_df).filter(
        f"{_IS_ADDITIVE} AND ({_IS_COUNTY} OR {_IS_STATE})"
    )
    total_aggs = {
        "state_value": expr(f"max(IF({_IS_STATE}, number, NULL))"),
        "county_sum": expr(f"sum(IF({_IS_COUNTY}, number, NULL))"),
    }
    state_grouping = Grouping.measure(
        filtered_df, ["short_desc", "state_alpha", "year"]
    )
    cells_df = state_grouping.apply(
        current_cells(filtered_df),
        lambda df, groups: groups.with_aggregates(df, total_aggs),
    )
    ratio = safe_ratio("county_sum", "state_value")
    return cells_df.filter(_IS_COUNTY).select(
        *COUNTY_YEAR_KEY,
        col("number").alias("county_value"),
        "state_value",
        safe_ratio("number", "state_value").alias("county_share"),
        ratio.alias("coverage_ratio"),
        in_coverage_band(ratio).alias("in_band"),
    )


def rank_counties(observations_df: DataFrame) -> DataFrame:
    """Score and rank counties within each state, per annual series and year."""
    peer_grouping = Grouping.measure(
        _filter_county_rows(observations_df), ["short_desc", "state_alpha", "year"]
    )
    scored_df = score_peers(
        _get_county_values(observations_df), peer_grouping, "county_value"
    )
    ranking_cols = (
        "n_peers",
        "zscore",
        "modified_zscore",
        "peer_rank",
        "peer_percentile",
    )
    return scored_df.select(
        *COUNTY_YEAR_KEY,
        "county_value",
        *ranking_cols,
        is_outlier("zscore").alias("is_outlier"),
    )


def compute_approx_county_percentile(observations_df: DataFrame) -> DataFrame:
    """Compute each county's approximate national percentile, per annual series and year."""
    counties_df = _get_county_values(observations_df)
    return add_approx_peer_percentile(
        counties_df, ["short_desc", "year"], "county_value", "approx_percentile"
    )


def compute_approx_benchmark(observations_df: DataFrame) -> DataFrame:
    """Compute the count, mean, and approximate median and MAD across areas, per series, level and period."""
    members_df = observations_df.filter(
        isnotnull(PERIOD_COLUMN)
        & ~col("state_alpha").isin(NATIONAL_TOTAL, OTHER_STATES)
    )
    peer_grouping = Grouping.measure(
        members_df, ["short_desc", "agg_level_desc", "year", PERIOD_COLUMN]
    )
    stats_df = compute_approx_peer_statistics(
        current_cells(members_df).filter("number IS NOT NULL"), peer_grouping, "number"
    )
    return stats_df.withColumnsRenamed(
        {"mean": "mean_value", "median": "approx_median", "mad": "approx_mad"}
    )


def census_comparison(observations_df: DataFrame) -> DataFrame:
    """Compute the survey estimate's relative error against the census count for each cell that has both."""
    census_df, survey_df = (
        current_cells(observations_df, programme)
        .filter("number IS NOT NULL")
        .withColumnRenamed("number", value_col)
        for programme, value_col in (
            (CENSUS, "census_value"),
            (SURVEY_PROGRAMME, "estimated_value"),
        )
    )
    joined_df = join_null_safe(census_df, survey_df, SOURCE_CELL_KEY)
    return joined_df.withColumn(
        "error_pct", relative_change("estimated_value", "census_value")
    )


def _filter_county_rows(observations_df: DataFrame) -> DataFrame:
    return filter_annual_grain(observations_df).filter(_IS_COUNTY)


def _get_county_values(observations_df: DataFrame) -> DataFrame:
    cells_df = current_cells(_filter_county_rows(observations_df)).filter(
        "number IS NOT NULL"
    )
    return cells_df.selectExpr(*COUNTY_YEAR_KEY, "number AS county_value")
