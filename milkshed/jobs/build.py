"""Jobs that build the full warehouse and run its data quality checks."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from milkshed.operators.checks import UNIQUE_KEY, Check, RowCheck
from milkshed.plans.quality import check_relation
from milkshed.plans.relations import BUILD_STEPS, RAW, RAW_SERIES, RELATIONS, Relation
from milkshed.series import Series
from milkshed.session import JobPool, run_concurrently, create_literal_df
from milkshed.sources.inputs import fingerprint_files, input_path, read_verified_raw
from milkshed.sources.warehouse import TableSource, Warehouse

log = logging.getLogger(__name__)

# Layer for the warehouse's own build and quality reports.
AUDIT_LAYER = "audit"

_ROW_COUNT_CHECK = RowCheck("row_count", "true")


class PublishedRelations(dict[str, DataFrame]):
    """Lazily loaded warehouse relations by name. Accessing an unpublished one raises ``FileNotFoundError``."""

    def __init__(self, warehouse: Warehouse):
        super().__init__()
        self.warehouse = warehouse

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self.warehouse.scan_table(RELATIONS[name].layer, name)
        return self[name]


@dataclass(frozen=True)
class RawSource:
    """Path resolver and reader for each series' raw files."""

    path_of: Callable[[Series], str]
    read: Callable[[SparkSession, str], DataFrame]

    @classmethod
    def parquet_tables(cls, data_dir: str) -> "RawSource":
        return cls(
            lambda series: input_path(data_dir, series.raw_table), read_verified_raw
        )


@dataclass(frozen=True)
class CheckResult:
    layer: str
    relation: str
    check_name: str
    failures: int
    status: str


@dataclass(frozen=True)
class BuildResult:
    """A relation's build action (``built`` or ``reused``), row count and check results."""

    relation: Relation
    action: str
    row_count: int
    verdicts: Sequence[CheckResult]

    @property
    def checks_failed(self) -> int:
        return sum(check_result.failures > 0 for check_result in self.verdicts)

    @property
    def gates_failed(self) -> int:
        """Number of failed checks that block a gated build. Duplicate keys only log a warning."""
        return sum(
            result.failures > 0 and result.check_name != UNIQUE_KEY
            for result in self.verdicts
        )


class WarehouseBuild:
    """Publishes relations in dependency order, building each from its published inputs.

    Every relation records its lineage: the files or input versions it was built from. Later runs
    need only this metadata to distinguish up-to-date relations from incomplete or stale ones.
    """

    def __init__(self, warehouse: Warehouse, source: RawSource):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.source = source
        self.published = PublishedRelations(warehouse)

    def run(self, names: Collection[str] = RELATIONS) -> None:
        """Publish the named relations without running checks."""
        for step in BUILD_STEPS:
            run_concurrently(
                self.spark,
                self._publish,
                [relation for relation in step if relation.name in names],
            )

    def run_checked(self, reuse: bool = False) -> list[BuildResult]:
        """Publish all relations and write the quality report. Checks run concurrently with later build steps."""
        futures = []
        with JobPool(self.spark) as pool:
            for step in BUILD_STEPS:
                actions = run_concurrently(
                    self.spark, lambda relation: self._publish(relation, reuse), step
                )
                futures += [
                    pool.submit(self._inspect, *args) for args in zip(step, actions)
                ]
        results = [future.result() for future in futures]
        _publish_quality_report(self.warehouse, [result.verdicts for result in results])
        return results

    def run_gated(self) -> list[BuildResult]:
        """Publish and check each relation before its dependents. Those downstream of a failure get no result."""
        results: list[BuildResult] = []
        for step in BUILD_STEPS:
            passed_names = {
                result.relation.name for result in results if not result.gates_failed
            }
            runnable = [
                relation
                for relation in step
                if passed_names.issuperset(relation.inputs)
            ]
            results += run_concurrently(
                self.spark, lambda rel: self._inspect(rel, self._publish(rel)), runnable
            )
        _publish_quality_report(self.warehouse, [result.verdicts for result in results])
        return results

    def _publish(self, relation: Relation, reuse: bool = False) -> str:
        table = self.warehouse.table(relation.layer, relation.name)
        lineage = self._origin(relation)
        if reuse and table.exists() and table.version().built_from == lineage:
            log.info("reused %s", relation.name)
            return "reused"

        self.published[relation.name] = self._build(relation, lineage)
        log.info("built %s", relation.name)
        return "built"

    def _build(self, relation: Relation, lineage: Mapping[str, str]) -> DataFrame:
        if relation.stored_as == "view":
            source = TableSource(RAW, *relation.inputs)
            return self.warehouse.publish_view(
                relation.build, source, relation.layer, relation.name, lineage
            )
        if relation.layer == RAW:
            df = self.source.read(
                self.spark, self.source.path_of(RAW_SERIES[relation.name])
            )
        else:
            df = relation.build(
                *[self.published[input_name] for input_name in relation.inputs]
            )
        return publish_relation(self.warehouse, relation, df, lineage)

    def _origin(self, relation: Relation) -> dict[str, str]:
        if relation.layer == RAW:
            return {
                "files": fingerprint_files(
                    self.spark, self.source.path_of(RAW_SERIES[relation.name])
                )
            }
        return {
            name: self.warehouse.table(RELATIONS[name].layer, name).version().stamp
            for name in relation.inputs
        }

    def _inspect(self, relation: Relation, action: str) -> BuildResult:
        # Add a check that fails on every row to get the row count from the same scan as the real checks.
        results = _run_checks(relation.name, self.published, [_ROW_COUNT_CHECK])
        (count_result,) = [
            result for result in results if result.check_name == _ROW_COUNT_CHECK.name
        ]
        return BuildResult(
            relation,
            action,
            count_result.failures,
            [r for r in results if r is not count_result],
        )


def publish_relation(
    warehouse: Warehouse,
    relation: Relation,
    df: DataFrame,
    built_from: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as the relation's table, using its layer and layout, and return the published table."""
    return warehouse.publish_table(
        df, relation.layer, relation.name, built_from, relation.layout
    )


def build_and_check(warehouse: Warehouse, source: RawSource) -> DataFrame:
    """Build and check the warehouse like ``build_warehouse``, but from any raw source."""
    summary = [
        {
            "relation": result.relation.name,
            "layer": result.relation.layer,
            "stored_as": result.relation.stored_as,
            "row_count": result.row_count,
            "checks_run": len(result.verdicts),
            "checks_failed": result.checks_failed,
        }
        for result in WarehouseBuild(warehouse, source).run_checked()
    ]
    counts_ddl = "row_count bigint, checks_run bigint, checks_failed bigint"
    return create_literal_df(
        warehouse.spark,
        summary,
        f"relation string, layer string, stored_as string, {counts_ddl}",
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all fifteen relations, run every check, and return row and failure counts per relation.

    Failed checks are reported but do not stop the build.
    """
    return build_and_check(
        Warehouse(spark, warehouse_dir), RawSource.parquet_tables(data_dir)
    )


def build_warehouse_gated(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse, skipping everything downstream of a failed check, and return each relation's status.

    Skipped tables keep their previous versions, and independent branches continue to build.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    summary = {name: {"relation": name, "status": "skipped"} for name in RELATIONS}
    for result in WarehouseBuild(
        warehouse, RawSource.parquet_tables(data_dir)
    ).run_gated():
        summary[result.relation.name] |= {
            "status": "failed" if result.gates_failed else "passed",
            "row_count": result.row_count,
            "checks_failed": result.gates_failed,
        }
    schema = "relation string, status string, row_count bigint, checks_failed bigint"
    return warehouse.publish_table(
        create_literal_df(spark, summary.values(), schema), AUDIT_LAYER, "gated_build"
    )


def resume_warehouse_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted build, reusing completed relations with unchanged inputs; return one row per relation."""
    build = WarehouseBuild(
        Warehouse(spark, warehouse_dir), RawSource.parquet_tables(data_dir)
    )
    summary = [
        {
            "relation": result.relation.name,
            "action": result.action,
            "row_count": result.row_count,
        }
        for result in build.run_checked(reuse=True)
    ]
    return create_literal_df(
        spark, summary, "relation string, action string, row_count bigint"
    )


def check_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    extra: Mapping[str, Sequence[Check]] | None = None,
) -> DataFrame:
    """Run all checks on a published warehouse without modifying its relations, and write the quality report.

    Python callers can pass custom checks in ``extra``, keyed by relation name.
    """
    extra = extra or {}
    if unknown_names := sorted(set(extra) - set(RELATIONS)):
        raise KeyError(
            f"checks were given for unknown relations: {', '.join(unknown_names)}"
        )
    published = PublishedRelations(Warehouse(spark, warehouse_dir))
    results = run_concurrently(
        spark, lambda name: _run_checks(name, published, extra.get(name, ())), RELATIONS
    )
    return _publish_quality_report(published.warehouse, results)


def quality_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all 69 checks on the published warehouse and return one row per check.

    If ``warehouse_dir`` is omitted, a scratch warehouse is built from the raw tables first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        WarehouseBuild(warehouse, RawSource.parquet_tables(data_dir)).run()
    return check_warehouse(spark, warehouse.root)


def query_warehouse(spark: SparkSession, warehouse_dir: str, sql: str) -> DataFrame:
    """Run a reading Spark SQL query over a warehouse's relations, named as in ``marts.production_trends``.

    Only the relations that the query names have to be finished. The fifteen may also go without their layer.
    """
    return Warehouse(spark, warehouse_dir).sql(
        sql, {name: relation.layer for name, relation in RELATIONS.items()}
    )


def _run_checks(
    name: str, published: PublishedRelations, extra: Sequence[Check] = ()
) -> list[CheckResult]:
    """Run a relation's checks. Failing rows are counted on the executors; only one row per check is collected."""
    return [
        CheckResult(*row) for row in check_relation(name, published, extra).collect()
    ]


def _publish_quality_report(
    warehouse: Warehouse, results_by_relation: Iterable[Sequence[CheckResult]]
) -> DataFrame:
    rows = [asdict(result) for results in results_by_relation for result in results]
    for row in rows:
        if row["failures"]:
            log.warning("%(relation)s: %(check_name)s has %(failures)d failures", row)
    schema = "layer string, relation string, check_name string, failures bigint, status string"
    return warehouse.publish_table(
        create_literal_df(warehouse.spark, rows, schema), AUDIT_LAYER, "quality_report"
    )
