"""Jobs that each publish one warehouse relation directly from the raw tables."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from milkshed.jobs.build import PublishedRelations, publish_relation
from milkshed.plans.relations import RELATIONS, LazyRelations
from milkshed.schemas import RAW_SCHEMA
from milkshed.series import NATIONAL_TOTAL
from milkshed.sources.folders import SharedPath
from milkshed.sources.inputs import input_path, read_input
from milkshed.sources.warehouse import FileSource, Warehouse


def derive_relations(
    spark: SparkSession,
    data_dir: str,
    shared: Collection[str] = ("annual_panel",),
    narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LazyRelations:
    """Return lazily built relations over the raw tables in ``data_dir``.

    Except in the benchmark and the ranking, states are computed independently. A report on specific states
    can therefore pass ``narrow`` to filter every raw table before any shuffle.
    """
    return LazyRelations(
        lambda series: narrow(read_input(spark, data_dir, series.raw_table)), shared
    )


def derive_national_relations(spark: SparkSession, data_dir: str) -> LazyRelations:
    """Return the relations filtered to the published national total."""
    return derive_relations(
        spark, data_dir, narrow=lambda df: df.filter(df.state_alpha == NATIONAL_TOTAL)
    )


def published(spark: SparkSession, warehouse_dir: str) -> Mapping[str, DataFrame]:
    """Return a warehouse's published relations, including applied revisions, without rebuilding them."""
    return PublishedRelations(Warehouse(spark, warehouse_dir))


def _publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, name: str
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    relation = RELATIONS[name]
    if relation.stored_as == "view":
        file_source = FileSource(
            SharedPath(spark, input_path(data_dir, *relation.inputs)).in_full(),
            RAW_SCHEMA,
        )
        return warehouse.publish_view(relation.build, file_source, relation.layer, name)
    return publish_relation(
        warehouse,
        relation,
        derive_relations(spark, data_dir, shared={"annual_panel"} - {name})[name],
    )


def stage_production(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the staging view of typed monthly milk production."""
    return _publish(spark, data_dir, warehouse_dir, "stage_production")


def stage_yield(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the staging view of typed monthly milk per cow."""
    return _publish(spark, data_dir, warehouse_dir, "stage_yield")


def stage_inventory(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the staging view of typed monthly cow inventory."""
    return _publish(spark, data_dir, warehouse_dir, "stage_inventory")


def stage_herds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the staging view of typed annual licensed herd counts."""
    return _publish(spark, data_dir, warehouse_dir, "stage_herds")


def monthly_panel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the monthly panel: production, yield and inventory per state and month."""
    return _publish(spark, data_dir, warehouse_dir, "monthly_panel")


def annual_panel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the panel aggregated by state and year, with complete years flagged."""
    return _publish(spark, data_dir, warehouse_dir, "annual_panel")


def peer_benchmark(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each year's count, mean, standard deviation, median and MAD of milk per cow."""
    return _publish(spark, data_dir, warehouse_dir, "peer_benchmark")


def herd_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish licensed herd counts with each year's average inventory and cows per herd."""
    return _publish(spark, data_dir, warehouse_dir, "herd_counts")


def production_trends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the trends mart: year-over-year change and trailing twelve-month sums."""
    return _publish(spark, data_dir, warehouse_dir, "production_trends")


def productivity_ranking(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the ranking mart: each state's milk per cow scored and ranked among that year's peers."""
    return _publish(spark, data_dir, warehouse_dir, "productivity_ranking")


def herd_consolidation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the consolidation mart: year-over-year change in herd count and size, and a base-100 index."""
    return _publish(spark, data_dir, warehouse_dir, "herd_consolidation")
