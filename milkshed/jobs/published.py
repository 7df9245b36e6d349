"""Jobs that read a published warehouse to produce reports, check failure details and a data catalog.

No relation is rebuilt or modified here, so all results include the revisions already applied to the warehouse.
If a required relation was never fully published, ``FileNotFoundError`` is raised before anything is written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from milkshed.jobs.build import (
    AUDIT_LAYER,
    PublishedRelations,
    RawSource,
    WarehouseBuild,
    query_warehouse,
)
from milkshed.jobs.revisions import build_revised_warehouse
from milkshed.operators.joins import union_by_name
from milkshed.plans.catalog import describe_relation
from milkshed.plans.quality import get_check_names, find_check_failures
from milkshed.plans.relations import RELATIONS
from milkshed.plans.reports import MART_REPORTS, unpivot_report
from milkshed.session import run_concurrently
from milkshed.sources.folders import overwrite_parquet, create_scratch_path
from milkshed.sources.warehouse import Warehouse

PRODUCTION_TRACE_SQL = """
SELECT state_alpha, year,
    count_if(step = 'raw') AS raw_rows,
    count_if(step = 'staged') AS staged_rows,
    count_if(step = 'panel') AS panel_rows,
    count_if(step = 'annual') AS annual_rows,
    sum(pounds) FILTER (WHERE step = 'staged') AS staged_production_lb,
    sum(pounds) FILTER (WHERE step = 'annual') AS annual_production_lb
FROM (
    SELECT state_alpha, year, 'raw' AS step, double(NULL) AS pounds FROM raw.raw_production
    UNION ALL SELECT state_alpha, year, 'staged', milk_production_lb FROM staging.stage_production
    UNION ALL SELECT state_alpha, year, 'panel', NULL FROM intermediate.monthly_panel
    UNION ALL SELECT state_alpha, year, 'annual', annual_production_lb FROM intermediate.annual_panel
)
GROUP BY state_alpha, year
"""


def trace_production(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count production rows per state and year at four pipeline stages to locate dropped or duplicated rows.

    No mart is required, so this also works on a build that was interrupted or blocked by a quality gate.
    """
    return query_warehouse(spark, warehouse_dir, PRODUCTION_TRACE_SQL)


def write_reports(
    spark: SparkSession, warehouse_dir: str, output_dir: str, report: str | None = None
) -> DataFrame:
    """Write all six reports, or only ``report``, from the stored marts and return the written rows in long format.

    Each report overwrites the Parquet directory of the same name in ``output_dir``.
    """
    if report and report not in MART_REPORTS:
        raise ValueError(
            f"there is no report {report}; choose from {', '.join(MART_REPORTS)}"
        )
    marts = PublishedRelations(Warehouse(spark, warehouse_dir))
    selected_plans = {
        name: plan for name, plan in MART_REPORTS.items() if report in (None, name)
    }
    reports = {
        name: build(*[marts[mart] for mart in inputs])
        for name, (build, inputs) in selected_plans.items()
    }

    def write_report(name: str) -> DataFrame:
        return unpivot_report(
            name, overwrite_parquet(reports[name], f"{output_dir}/{name}")
        )

    return union_by_name(run_concurrently(spark, write_report, reports))


def store_failures(
    spark: SparkSession,
    warehouse_dir: str,
    relation: str | None = None,
    check: str | None = None,
) -> DataFrame:
    """Write the rows and keys that fail each check to ``audit.check_failures``, and return them.

    Passing ``relation`` or ``check`` runs only the matching checks and preserves the stored failures of the rest.
    """
    selected_names = [
        name
        for name in RELATIONS
        if relation in (None, name) and check in (None, *get_check_names(name))
    ]
    if not selected_names:
        raise ValueError(
            f"there is no check {check or ''} of {relation or 'any relation'}"
        )
    warehouse = Warehouse(spark, warehouse_dir)
    relations = PublishedRelations(warehouse)
    table = warehouse.table(AUDIT_LAYER, "check_failures")
    failure_dfs = run_concurrently(
        spark, lambda name: find_check_failures(name, relations, check), selected_names
    )

    is_rechecked = col("relation").isin(selected_names) & (
        col("check_name") == check if check else lit(True)
    )
    if (relation or check) and table.exists():
        failure_dfs.append(table.read().filter(~is_rechecked))
    return table.replace(union_by_name(failure_dfs)).filter(is_rechecked)


def write_catalog(
    spark: SparkSession, warehouse_dir: str, output_dir: str
) -> DataFrame:
    """Describe every column of the fifteen relations: type, lineage, checks, and null and distinct counts.

    Overwrites the ``catalog`` Parquet directory in ``output_dir`` and returns the written rows.
    """
    relations = PublishedRelations(Warehouse(spark, warehouse_dir))
    catalog_dfs = run_concurrently(
        spark, lambda name: describe_relation(name, relations[name]), RELATIONS
    )
    return overwrite_parquet(
        union_by_name(catalog_dfs).coalesce(1), f"{output_dir}/catalog"
    )


def report_stored_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the six reports from a revised warehouse's marts and return one row per report row and measure.

    Without ``warehouse_dir``, a scratch warehouse is first built from the raw tables and all revisions.
    """
    warehouse_dir = warehouse_dir or build_revised_warehouse(spark, data_dir).root
    return write_reports(
        spark, warehouse_dir, output_dir or create_scratch_path(spark, "reports")
    )


def store_check_failures(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return the check failures of a revised warehouse, one row per failure.

    Without ``warehouse_dir``, a scratch warehouse is first built from the raw tables and all revisions.
    """
    return store_failures(
        spark, warehouse_dir or build_revised_warehouse(spark, data_dir).root
    )


def catalog_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a warehouse's data catalog, with one row per relation and column.

    Without ``warehouse_dir``, a scratch warehouse is first built from the raw tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        WarehouseBuild(warehouse, RawSource.parquet_tables(data_dir)).run()
    return write_catalog(
        spark, warehouse.root, output_dir or create_scratch_path(spark, "catalog")
    )
