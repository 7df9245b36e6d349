"""Jobs that keep stored tables up to date as the source publishes new and corrected values."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, floor, lit

from milkshed.jobs.build import RawSource, WarehouseBuild, publish_relation
from milkshed.operators.upserts import upsert_rows
from milkshed.plans import revisions as plans
from milkshed.plans.relations import (
    YEAR_LAYOUT,
    RAW,
    RAW_LAYOUT,
    RAW_SERIES,
    RELATIONS,
    LazyRelations,
)
from milkshed.plans.staging import union_series
from milkshed.schemas import RAW_COLUMNS
from milkshed.series import ALL_SERIES, MONTHLY_SERIES, Series
from milkshed.session import run_concurrently
from milkshed.sources.folders import materialize
from milkshed.sources.inputs import read_input, read_raw
from milkshed.sources.tables import VersionedTable
from milkshed.sources.warehouse import Warehouse

HISTORY_LAYER = "history"


class RevisedRawLayer:
    """Applies revision batches to a warehouse's four raw tables."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.tables = {
            series: warehouse.table(RAW, series.raw_table) for series in ALL_SERIES
        }

    def apply(self, batch_df: DataFrame) -> None:
        """Merge a batch into the affected year partitions. Other years and series are neither read nor written.

        No table is committed until the files for all tables are written. Revised tables keep their snapshot
        lineage, so a resumed build does not reload them and propagates the revisions to the marts.
        """
        latest_df = materialize(plans.get_latest_revisions(batch_df))
        years_by_series = dict(
            latest_df.groupBy("series").agg(collect_set("year")).collect()
        )

        def prepare(series: Series) -> Callable[[], object]:
            table = self.tables[series]
            series_df = latest_df.filter(col("series") == series.name)
            version = table.version()
            is_partitioned_by_year = version.partition_by == RAW_LAYOUT.partition_by
            affected_partitions = (
                years_by_series[series.name]
                if is_partitioned_by_year
                else table.partitions_of(series_df)
            )
            return table.prepare_merge(
                affected_partitions,
                lambda existing_df: plans.merge_revision_batch(existing_df, series_df),
                version.built_from,
                gather=False,
            )

        for commit in run_concurrently(
            self.spark,
            prepare,
            [series for series in self.tables if series.name in years_by_series],
        ):
            commit()

    def read(self) -> DataFrame:
        """Return all stored rows with their series and originating ``revision_id``."""
        stored_df = union_series(
            {
                series: table.read(bookkeeping=True)
                for series, table in self.tables.items()
            }
        )
        return stored_df.selectExpr("series", *RAW_COLUMNS, "revision_id")


def upsert_revisions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert new and corrected values into the stored raw tables, and return all their rows.

    The feed is applied in ``batches`` equal intervals of arrival time. Raw tables missing from the warehouse
    are loaded first.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    warehouse = Warehouse(spark, warehouse_dir)
    missing_tables = [
        name for name in RAW_SERIES if not warehouse.table(RAW, name).exists()
    ]
    WarehouseBuild(warehouse, RawSource.parquet_tables(data_dir)).run(missing_tables)

    raw_layer = RevisedRawLayer(warehouse)
    revisions = read_input(spark, data_dir, "revisions")
    arrival_seconds = expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    )
    min_arrival, max_arrival = revisions.agg(
        F.min(arrival_seconds), F.max(arrival_seconds)
    ).first()
    if min_arrival is not None:
        batch_id_col = floor(
            (arrival_seconds - min_arrival) * batches / (max_arrival - min_arrival + 1)
        )
        for batch_id in range(batches):
            raw_layer.apply(revisions.filter(batch_id_col == batch_id))
    return raw_layer.read()


def build_revised_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a new scratch warehouse from the raw tables after applying ``upsert_revisions``."""
    warehouse = Warehouse(spark)
    upsert_revisions(spark, data_dir, warehouse.root)
    WarehouseBuild(warehouse, RawSource.parquet_tables(data_dir)).run(
        RELATIONS.keys() - RAW_SERIES.keys()
    )
    return warehouse


def refresh_trends(
    mart: VersionedTable,
    raw_tables: Mapping[Series, DataFrame],
    revisions: DataFrame,
    new_revisions: DataFrame,
) -> None:
    """Recompute the states affected by ``new_revisions`` using all ``revisions``, and upsert them into the mart.

    A corrected month affects later lags and rolling sums but never earlier ones, so the mart is rewritten only
    from the earliest revised year onward.
    """
    (first_year,) = (
        plans.filter_panel_revisions(new_revisions).agg(F.min("year")).first()
    )
    if first_year is None:
        return
    states_df = plans.get_revised_panel_keys(new_revisions, "state_alpha")
    version = mart.version()
    recomputed_df = plans.build_revised_relations(raw_tables, revisions, states_df)[
        "production_trends"
    ]
    if version.partition_by == YEAR_LAYOUT.partition_by:
        years = {
            first_year,
            *[year for year in version.partitions if year > first_year],
        }
        mart.merge(
            years,
            lambda existing_df: upsert_rows(
                existing_df, states_df, recomputed_df.filter(col("year") >= first_year)
            ),
        )
    else:
        mart.replace(upsert_rows(mart.read(), states_df, recomputed_df), YEAR_LAYOUT)


def incremental_trends_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Refresh the stored trends mart by recomputing only the revised states, and return the full mart.

    If the mart does not exist, it is first built from the raw tables. For an existing mart, ``since`` is an
    optional watermark: the arrival time up to which revisions have already been applied.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    trends = RELATIONS["production_trends"]
    raw_tables = read_raw(spark, data_dir, MONTHLY_SERIES)
    mart = warehouse.table(trends.layer, trends.name)
    if not mart.exists():
        publish_relation(warehouse, trends, LazyRelations(raw_tables.get)[trends.name])
        since = None

    revisions = read_input(spark, data_dir, "revisions")
    new_revisions = (
        revisions.filter(col("received_at") > lit(since).cast("timestamp_ntz"))
        if since
        else revisions
    )
    refresh_trends(mart, raw_tables, revisions, new_revisions)
    return mart.read()


def ranking_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the states that enter or leave the ranking, or change rank or outlier flag, after revisions."""
    revisions = read_input(spark, data_dir, "revisions")
    return plans.ranking_restatement(
        read_raw(spark, data_dir, MONTHLY_SERIES), revisions
    )


def ranking_as_of(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Return the point-in-time ranking mart, using only the revisions published up to ``as_of``.

    The default cutoff is the end of the month preceding the latest revision.
    """
    revisions = read_input(spark, data_dir, "revisions")
    if as_of:
        revisions_as_of = revisions.filter(
            col("load_time") <= lit(as_of).cast("timestamp_ntz")
        )
    else:
        (latest_month_start,) = revisions.selectExpr(
            "trunc(date(max(load_time)), 'month')"
        ).first()
        revisions_as_of = revisions.filter(
            col("load_time").cast("date") < latest_month_start
        )
    return plans.build_revised_relations(
        read_raw(spark, data_dir, MONTHLY_SERIES), revisions_as_of
    )["productivity_ranking"]


def revision_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each revised cell's value history with validity intervals, so past reports can be reproduced."""
    history_df = plans.build_value_history(read_input(spark, data_dir, "revisions"))
    return Warehouse(spark, warehouse_dir).publish_table(
        history_df, HISTORY_LAYER, "cell_versions"
    )


def revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency, magnitude and direction of revisions to stored values, per series and year."""
    return plans.revision_bias(
        read_raw(spark, data_dir), read_input(spark, data_dir, "revisions")
    )
