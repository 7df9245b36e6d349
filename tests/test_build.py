"""Tests for warehouse builds, quality gates, resuming, data quality checks and exports."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from milkshed.cli import main
from milkshed.jobs import build, export
from milkshed.jobs.revisions import incremental_trends_refresh, upsert_revisions
from milkshed.operators.checks import QueryCheck
from milkshed.plans.relations import MARTS, RELATIONS
from milkshed.schemas import MART_SCHEMAS
from milkshed.series import HERDS, INVENTORY, PRODUCTION, YIELD
from milkshed.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_monthly_rows,
    make_raw_row,
    collect_rows,
    write_input,
)

HERD_RELATIONS = {"raw_herds", "stage_herds", "herd_counts", "herd_consolidation"}


def write_clean_tables(data_dir: Path) -> None:
    """Write one year of input that passes every check: 24 states covering 96 percent of the national total."""
    sizes = {f"S{number:02d}": 1 for number in range(24)} | {"US": 25}
    value_fns = {
        PRODUCTION: lambda index, size: 2_000_000 * size,
        YIELD: lambda index, size: 1900 + 10 * index,
        INVENTORY: lambda index, size: 1000 * size,
    }
    for series, value_fn in value_fns.items():
        state_rows = [
            make_monthly_rows(state, 2020, [value_fn(index, sizes[state])] * 12)
            for index, state in enumerate(sizes)
        ]
        write_input(
            data_dir, series.raw_table, [row for rows in state_rows for row in rows]
        )
    write_input(
        data_dir,
        HERDS.raw_table,
        [make_raw_row(state, 2020, "YEAR", 5 * size) for state, size in sizes.items()],
    )


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("clean")
    write_clean_tables(base_dir / "in")
    return (
        base_dir,
        build.build_warehouse(
            spark, str(base_dir / "in"), str(base_dir / "warehouse")
        ).collect(),
    )


@pytest.fixture
def clean_dir(first_build):
    return str(first_build[0] / "in")


@pytest.fixture
def warehouse(spark, first_build, tmp_path):
    """A per-test copy of the built warehouse that is safe to modify."""
    return Warehouse(
        spark,
        str(shutil.copytree(first_build[0] / "warehouse", tmp_path / "warehouse")),
    )


def get_version_stamps(warehouse):
    return {
        name: warehouse.table(relation.layer, name).version().stamp
        for name, relation in RELATIONS.items()
    }


def test_clean_tables_pass_all_69_checks(first_build):
    summary = {row.relation: row for row in first_build[1]}
    assert sum(row.checks_run for row in summary.values()) == 69
    assert not any(row.checks_failed for row in summary.values())
    assert (
        summary["production_trends"].row_count,
        summary["productivity_ranking"].row_count,
    ) == (300, 24)


def test_published_relations_are_queryable_and_match_declared_schemas(spark, warehouse):
    join_sql = "SELECT count(*) FROM stage_yield JOIN herd_counts USING (state_alpha)"
    assert collect_rows(build.query_warehouse(spark, warehouse.root, join_sql)) == [
        (300,)
    ]
    for name, schema in MART_SCHEMAS.items():
        assert build.query_warehouse(
            spark, warehouse.root, f"TABLE marts.{name}"
        ).schema == StructType.fromDDL(schema)


def test_raw_table_schema_is_validated(spark, tmp_path):
    write_clean_tables(tmp_path / "in")
    source = build.RawSource.parquet_tables(str(tmp_path / "in"))
    invalid_df = spark.read.parquet(source.path_of(YIELD)).selectExpr(
        "* EXCEPT (year, unit_desc)", "'2020' AS year"
    )
    invalid_df.write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(
        ValueError,
        match="year should be int but is string; unit_desc should be string but is missing",
    ):
        source.read(spark, str(tmp_path / "damaged"))


def test_check_warehouse_runs_custom_checks_without_modifying_relations(
    spark, warehouse
):
    stamps_before = get_version_stamps(warehouse)
    custom_check = QueryCheck(
        "no_leader", lambda ranking: ranking.filter("productivity_rank = 1")
    )
    report = build.check_warehouse(
        spark, warehouse.root, extra={"productivity_ranking": [custom_check]}
    )
    assert collect_rows(report.filter("status = 'fail'")) == [
        ("marts", "productivity_ranking", "no_leader", 1, "fail")
    ]
    assert warehouse.scan_table(build.AUDIT_LAYER, "quality_report").count() == 70
    assert get_version_stamps(warehouse) == stamps_before


def test_failed_quality_gate_skips_only_downstream_relations_and_exits_nonzero(
    spark, warehouse, tmp_path
):
    write_clean_tables(tmp_path / "in")
    write_input(
        tmp_path / "in",
        "raw_herds",
        [make_raw_row("S00", 2021, "YEAR", 5, unit_desc="FARMS")],
        "wrong-unit",
    )
    write_input(
        tmp_path / "in",
        "raw_yield",
        [make_raw_row("S00", 2020, "YEAR", 1)] * 2,
        "repeated-key",
    )
    stamps_before = get_version_stamps(warehouse)

    assert (
        main(
            [
                "build_warehouse_gated",
                str(tmp_path / "in"),
                "--warehouse-dir",
                warehouse.root,
            ]
        )
        == 1
    )

    not_passed_df = warehouse.scan_table(build.AUDIT_LAYER, "gated_build").filter(
        "status <> 'passed'"
    )
    skipped = {"herd_counts", "herd_consolidation"}
    assert dict(collect_rows(not_passed_df, "relation", "status")) == {
        "stage_herds": "failed"
    } | dict.fromkeys(skipped, "skipped")
    assert {
        name
        for name, stamp in get_version_stamps(warehouse).items()
        if stamp == stamps_before[name]
    } == skipped


def test_interrupted_build_resumes_without_rebuilding_completed_relations(
    spark, clean_dir, first_build, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    publish_table = Warehouse.publish_table

    def fail_during_trends_write(self, df, layer, name, *args):
        output_df = (
            df.filter("state_alpha < 'US' OR raise_error('stopped')")
            if name == "production_trends"
            else df
        )
        return publish_table(self, output_df, layer, name, *args)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(Warehouse, "publish_table", fail_during_trends_write)
        build.build_warehouse(spark, clean_dir, warehouse.root)
    assert not warehouse.table(MARTS, "production_trends").exists()
    completed_files = set(tmp_path.glob("intermediate/*_panel/**/*.parquet"))

    resumed = build.resume_warehouse_build(spark, clean_dir, warehouse.root).collect()

    built = {row.relation for row in resumed if row.action == "built"}
    assert built == {"peer_benchmark", "herd_counts", *MART_SCHEMAS}
    assert {row.relation: row.row_count for row in resumed} == {
        row.relation: row.row_count for row in first_build[1]
    }
    assert set(tmp_path.glob("intermediate/*_panel/**/*.parquet")) == completed_files
    files_on_disk = {
        f"file://{file}"
        for file in tmp_path.glob("marts/production_trends/**/*.parquet")
    }
    assert files_on_disk == set(
        warehouse.scan_table(MARTS, "production_trends").inputFiles()
    )


def test_changed_input_rebuilds_downstream_relations(spark, tmp_path):
    write_clean_tables(tmp_path / "in")

    def run_build():
        source = build.RawSource.parquet_tables(str(tmp_path / "in"))
        outcomes = build.WarehouseBuild(
            Warehouse(spark, str(tmp_path / "warehouse")), source
        ).run_checked(reuse=True)
        return {outcome.relation.name: outcome.action for outcome in outcomes}

    assert set(run_build().values()) == {"built"}
    write_input(
        tmp_path / "in",
        "raw_herds",
        [make_raw_row("S00", 2021, "YEAR", 4)],
        "next-year",
    )
    assert {
        name for name, action in run_build().items() if action == "built"
    } == HERD_RELATIONS
    assert (
        Warehouse(spark, str(tmp_path / "warehouse"))
        .scan_table(MARTS, "herd_consolidation")
        .count()
        == 26
    )


def test_resumed_build_propagates_upserted_revisions_to_marts(
    spark, clean_dir, warehouse, tmp_path
):
    timestamps = dict.fromkeys(("load_time", "received_at"), datetime(2021, 1, 1))
    write_input(
        tmp_path,
        "revisions",
        [
            make_raw_row(
                "S00", 2020, "MAY", 9000, series="yield", revision_id=1, **timestamps
            )
        ],
    )
    upsert_revisions(spark, str(tmp_path), warehouse.root)
    build.resume_warehouse_build(spark, clean_dir, warehouse.root)
    top_ranked_df = warehouse.scan_table(MARTS, "productivity_ranking").filter(
        "productivity_rank = 1"
    )
    assert collect_rows(top_ranked_df, "state_alpha") == [("S00",)]


def test_refreshed_mart_is_rebuilt_when_upstream_panel_lacks_its_revisions(
    spark, clean_dir, warehouse, tmp_path
):
    timestamps = dict.fromkeys(("load_time", "received_at"), datetime(2021, 2, 1))
    write_clean_tables(tmp_path / "in")
    new_month = make_raw_row(
        "S00", 2021, "JAN", 1950, series="yield", revision_id=1, **timestamps
    )
    write_input(tmp_path / "in", "revisions", [new_month])
    assert (
        incremental_trends_refresh(spark, str(tmp_path / "in"), warehouse.root).count()
        == 301
    )

    resumed = build.resume_warehouse_build(spark, clean_dir, warehouse.root)

    assert collect_rows(resumed.filter("action = 'built'"), "relation") == [
        ("production_trends",)
    ]
    relations = build.PublishedRelations(warehouse)
    panel = relations["monthly_panel"]
    assert_same_rows(relations["production_trends"].select(panel.columns), panel)


def test_cli_check_export_and_dashboard_commands(spark, warehouse, tmp_path, capsys):
    assert main(["check_warehouse", warehouse.root]) == 0
    assert (
        main(
            [
                "export_marts",
                warehouse.root,
                str(tmp_path / "marts"),
                "--save",
                str(tmp_path / "audit"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 46
    assert (
        main(
            ["write_dashboard_views", str(tmp_path / "marts"), str(tmp_path / "views")]
        )
        == 0
    )
    assert "600.0M lb" in capsys.readouterr().out
    row_counts = {
        view.name: spark.read.text(str(view)).count()
        for view in (tmp_path / "views").iterdir()
    }
    assert row_counts == {
        "cards": 4,
        "distinct_states": 24,
        "latest_leaderboard": 24,
        "national_herd_series": 1,
        "production_pivot": 0,
    }


def test_missing_marts_and_exports_raise_clear_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="marts/production_trends"):
        export.export_marts(spark, str(tmp_path / "warehouse"), str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError, match="export it first"):
        export.write_dashboard_views(
            spark, str(tmp_path / "out"), str(tmp_path / "views")
        )
    assert main(["check_warehouse", str(tmp_path / "warehouse")]) == 2
    assert not list(tmp_path.iterdir())
