"""Jobs that each produce one dashboard table.

Given ``warehouse_dir``, a report reads only that warehouse's stored marts, including applied revisions. Otherwise
it is derived from the raw tables, computing only the relations it needs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milkshed.jobs.tables import derive_relations, derive_national_relations, published
from milkshed.operators.joins import union_by_name
from milkshed.plans import reports
from milkshed.series import MONTHLY_SERIES
from milkshed.session import run_concurrently


def consolidation_movers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest herd count, size and index of the states that lost herds fastest, lowest index first."""
    shared_names = ["annual_panel", "herd_consolidation"]
    relations = (
        published(spark, warehouse_dir)
        if warehouse_dir
        else derive_relations(spark, data_dir, shared_names)
    )
    return reports.consolidation_movers(relations["herd_consolidation"])


def latest_leaderboard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the states in rank order for the latest ranked year, with peer mean, z-score and outlier flag."""
    relations = (
        published(spark, warehouse_dir)
        if warehouse_dir
        else derive_relations(spark, data_dir)
    )
    return reports.latest_leaderboard(relations["productivity_ranking"])


def kpi_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row of national KPIs: trailing production and yield, herd count, and their changes."""
    relations = (
        published(spark, warehouse_dir)
        if warehouse_dir
        else derive_national_relations(spark, data_dir)
    )
    marts = run_concurrently(
        spark, lambda name: relations[name], ["production_trends", "herd_consolidation"]
    )
    return reports.kpi_snapshot(*marts)


def national_herd_series(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the national licensed herd count and cows per herd by year."""
    if warehouse_dir:
        return reports.national_herd_series(
            published(spark, warehouse_dir)["herd_consolidation"]
        )
    return reports.national_herd_series(
        derive_national_relations(spark, data_dir)["herd_counts"]
    )


def production_pivot(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    states: Sequence[str] = reports.CHART_STATES,
) -> DataFrame:
    """Pivot monthly production to one column per selected state, for charting."""
    return reports.production_pivot(
        _load_monthly_rows(spark, data_dir, warehouse_dir), states
    )


def distinct_states(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the sorted distinct states available for selection in the trends mart."""
    return reports.distinct_states(_load_monthly_rows(spark, data_dir, warehouse_dir))


def report_labels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return display labels for the month, yield, production and change of each row in the trends mart."""
    relations = (
        published(spark, warehouse_dir)
        if warehouse_dir
        else derive_relations(spark, data_dir)
    )
    labeled_df = reports.report_labels(
        relations["production_trends"], reports.TREND_LABELS
    )
    return labeled_df.selectExpr("state_alpha", "month_date", *reports.TREND_LABELS)


def _load_monthly_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Read the stored trends mart, or else the staged monthly rows, which have the same states, months and values."""
    if warehouse_dir:
        return published(spark, warehouse_dir)["production_trends"]
    relations = derive_relations(spark, data_dir)
    return union_by_name(relations[series.staging_view] for series in MONTHLY_SERIES)
