"""Jobs that export the marts for the dashboard, including the end-to-end refresh from the source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from milkshed.jobs.build import WarehouseBuild
from milkshed.jobs.ingest import ingest_source_series, snapshot_source
from milkshed.jobs.tables import derive_relations
from milkshed.operators.joins import union_by_name
from milkshed.plans import reports
from milkshed.plans.intermediate import annual_panel
from milkshed.plans.relations import MARTS
from milkshed.schemas import MART_SCHEMAS, STATE
from milkshed.session import run_concurrently
from milkshed.sources.folders import materialize, create_scratch_path
from milkshed.sources.json_files import audit_json, export_json, scan_json
from milkshed.sources.warehouse import Warehouse


def export_marts(spark: SparkSession, warehouse_dir: str, export_dir: str) -> DataFrame:
    """Overwrite each stored mart's JSON export and return an audit of the files, one row per mart and column.

    If a mart is missing, nothing is written.
    """
    marts = {
        name: Warehouse(spark, warehouse_dir).scan_table(MARTS, name)
        for name in MART_SCHEMAS
    }
    _export_all(spark, marts, export_dir)
    return union_by_name(
        audit_json(spark, f"{export_dir}/{name}", schema).selectExpr(
            f"'{name}' AS mart", "*"
        )
        for name, schema in MART_SCHEMAS.items()
    )


def load_marts(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Read the exported marts with their declared schemas. A missing export raises ``FileNotFoundError``."""
    return {
        name: scan_json(spark, f"{export_dir}/{name}", schema)
        for name, schema in MART_SCHEMAS.items()
    }


def write_dashboard_views(
    spark: SparkSession, export_dir: str, output_dir: str
) -> DataFrame:
    """Write the dashboard's KPI cards and four views as JSON from the exported marts, and return the cards."""
    marts = load_marts(spark, export_dir)
    trends_df = marts["production_trends"]
    consolidation_df = marts["herd_consolidation"]
    views = {
        "cards": reports.build_kpi_cards(
            reports.kpi_snapshot(trends_df, consolidation_df)
        ),
        "distinct_states": reports.distinct_states(trends_df),
        "production_pivot": reports.production_pivot(trends_df),
        "latest_leaderboard": reports.latest_leaderboard(marts["productivity_ranking"]),
        "national_herd_series": reports.national_herd_series(consolidation_df),
    }
    _export_all(spark, views, output_dir)
    return scan_json(spark, f"{output_dir}/cards", views["cards"].schema.toDDL())


def export_marts_json(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the three stored marts as JSON and return an audit of the files, one row per mart and column.

    Without ``warehouse_dir``, the marts are first built from the raw tables in a scratch warehouse.
    """
    warehouse = _ensure_warehouse_with_marts(spark, data_dir, warehouse_dir)
    return export_marts(
        spark, warehouse.root, output_dir or create_scratch_path(spark, "export")
    )


def publish_dashboard_views(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the marts, write the dashboard views from that export, and return the four KPI cards.

    Without ``warehouse_dir``, the marts are first built from the raw tables in a scratch warehouse.
    """
    output_dir = output_dir or create_scratch_path(spark, "dashboard")
    export_marts(
        spark,
        _ensure_warehouse_with_marts(spark, data_dir, warehouse_dir).root,
        f"{output_dir}/marts",
    )
    return write_dashboard_views(spark, f"{output_dir}/marts", f"{output_dir}/views")


def refresh_from_source(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the series, rebuild and validate the warehouse, export the marts, and return the exported ranking.

    Each step publishes its output only once it is complete, so an interrupted refresh is safe to rerun.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    output_dir = output_dir or create_scratch_path(spark, "refresh")
    ingest_source_series(spark, data_dir, f"{output_dir}/snapshots")
    WarehouseBuild(warehouse, snapshot_source(f"{output_dir}/snapshots")).run_checked()
    export_marts(spark, warehouse.root, f"{output_dir}/marts")
    score_cols = (
        "annual_milk_per_cow_lb",
        "n_states",
        "per_cow_zscore",
        "productivity_rank",
        "is_productivity_outlier",
    )
    return load_marts(spark, f"{output_dir}/marts")["productivity_ranking"].selectExpr(
        *STATE, "year", *score_cols
    )


def _ensure_warehouse_with_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        relations = derive_relations(spark, data_dir)

        def publish_mart(name: str) -> DataFrame:
            return warehouse.publish_table(relations[name], MARTS, name)

        # The trends mart contains the full monthly panel, so reuse it to avoid computing the panel twice.
        relations["annual_panel"] = materialize(
            annual_panel(publish_mart("production_trends"))
        )
        run_concurrently(
            spark, publish_mart, ["productivity_ranking", "herd_consolidation"]
        )
    return warehouse


def _export_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    run_concurrently(
        spark, lambda name: export_json(tables[name], f"{folder}/{name}"), tables
    )
