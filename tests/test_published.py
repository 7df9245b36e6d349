"""Jobs that read a warehouse must see its published data, including revisions, without modifying it."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from milkshed.cli import JOBS, main
from milkshed.jobs import build, published
from milkshed.jobs.revisions import build_revised_warehouse
from milkshed.plans.relations import RAW, RELATIONS, STAGING, get_relation_names
from milkshed.plans.reports import MART_REPORTS
from milkshed.sources.warehouse import Warehouse
from milkshed.statements import load_statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_raw_row,
    collect_rows,
    write_input,
)

MISSING_INPUT_DIR = "no-such-folder"


def publish(spark, data_dir, warehouse_dir, relation_names=RELATIONS):
    warehouse = Warehouse(spark, str(warehouse_dir))
    build.WarehouseBuild(warehouse, build.RawSource.parquet_tables(str(data_dir))).run(
        relation_names
    )
    return warehouse


def get_version_stamps(warehouse):
    return {
        name: warehouse.table(relation.layer, name).version().stamp
        for name, relation in RELATIONS.items()
    }


@pytest.fixture(scope="module")
def revised(spark, messy_dir):
    warehouse = build_revised_warehouse(spark, messy_dir)
    initial_stamps = get_version_stamps(warehouse)
    yield warehouse
    assert get_version_stamps(warehouse) == initial_stamps


@pytest.fixture(scope="module")
def verdicts(spark, revised):
    report_rows = build.check_warehouse(spark, revised.root).collect()
    return {(row.relation, row.check_name): row.failures for row in report_rows}


@pytest.fixture(scope="module")
def half_built(spark, messy_dir, tmp_path_factory):
    relation_names = [
        *get_relation_names(RAW),
        *get_relation_names(STAGING),
        "monthly_panel",
        "annual_panel",
    ]
    return publish(spark, messy_dir, tmp_path_factory.mktemp("half"), relation_names)


def test_store_failures_writes_one_row_per_failure(spark, revised, verdicts):
    all_failures = collect_rows(published.store_failures(spark, revised.root))
    assert Counter(row[:2] for row in all_failures) == +Counter(verdicts)

    yield_failures_df = published.store_failures(
        spark, revised.root, check="yield_band"
    )
    assert_same_rows(
        yield_failures_df, [row for row in all_failures if row[1] == "yield_band"]
    )
    assert_same_rows(
        revised.scan_table(build.AUDIT_LAYER, "check_failures"), all_failures
    )
    with pytest.raises(ValueError, match="no check herd_size of raw_yield"):
        published.store_failures(spark, revised.root, "raw_yield", "herd_size")


def test_stored_failures_include_keys_labels_and_values(spark, tmp_path):
    production_rows = [
        make_raw_row("WI", 2020, "MAY", 50, unit_desc="TONS"),
        make_raw_row("US", 2020, "MAY", 100),
    ]
    write_input(tmp_path, "raw_production", production_rows)
    write_input(
        tmp_path,
        "raw_yield",
        [
            make_raw_row("ID", 2020, "MAY", 9000),
            *[make_raw_row("WI", 2020, None, 1)] * 3,
        ],
    )
    write_input(tmp_path, "raw_inventory", [make_raw_row("WI", 2020, "MAY", 12_000)])
    write_input(tmp_path, "raw_herds", [make_raw_row("WI", 2020, "YEAR", 2)])
    may = date(2020, 5, 1)
    assert_same_rows(
        published.store_failures(
            spark, publish(spark, tmp_path, tmp_path / "warehouse").root
        ),
        [
            ("raw_yield", "unique_key", "WI", 2020, None, None, 3.0),
            (
                "stage_production",
                "accepted_values:unit_desc",
                None,
                None,
                None,
                "TONS",
                1.0,
            ),
            ("monthly_panel", "relationship:state_alpha", "ID", 2020, may, None, None),
            ("monthly_panel", "reconciliation", None, 2020, may, None, 0.5),
            ("production_trends", "yield_band", "ID", 2020, may, None, 9000.0),
            (
                "herd_consolidation",
                "range:cows_per_herd",
                "WI",
                2020,
                None,
                None,
                6000.0,
            ),
            ("herd_consolidation", "herd_size", "WI", 2020, None, None, 6000.0),
        ],
    )


@pytest.mark.parametrize(
    ("job", "check", "amount"),
    [
        ("check_yield_band", ("production_trends", "yield_band"), "count(*)"),
        ("check_herd_size", ("herd_consolidation", "herd_size"), "count(*)"),
        ("check_reconciliation", ("monthly_panel", "reconciliation"), "count(*)"),
        (
            "check_relationship",
            ("monthly_panel", "relationship:state_alpha"),
            "coalesce(sum(orphan_rows), 0)",
        ),
        (
            "check_accepted_units",
            ("stage_yield", "accepted_values:unit_desc"),
            "count_if(series = 'yield')",
        ),
    ],
)
def test_row_level_check_matches_warehouse_failure_count(
    spark, revised, verdicts, job, check, amount
):
    assert collect_rows(
        JOBS[job](spark, MISSING_INPUT_DIR, revised.root).selectExpr(amount)
    ) == [(verdicts[check],)]


def test_reports_read_only_marts_and_overwrite_previous_output(
    spark, revised, tmp_path
):
    assert (
        main(["write_reports", revised.root, str(tmp_path), "--report", "kpi_snapshot"])
        == 0
    )
    assert [report_dir.name for report_dir in tmp_path.iterdir()] == ["kpi_snapshot"]
    published.report_stored_marts(spark, MISSING_INPUT_DIR, revised.root, str(tmp_path))
    for name in MART_REPORTS:
        report_df = JOBS[name](spark, MISSING_INPUT_DIR, revised.root)
        assert all("/marts/" in file for file in report_df.inputFiles())
        assert_same_rows(spark.read.parquet(str(tmp_path / name)), report_df)


def test_catalog_describes_every_published_column(spark, revised, tmp_path):
    entries = published.write_catalog(spark, revised.root, str(tmp_path)).collect()
    catalog = {(entry.relation, entry.column_name): entry for entry in entries}
    assert len(catalog) == 159
    for name in RELATIONS:
        df = build.PublishedRelations(revised)[name]
        for (column, data_type), values in zip(
            df.dtypes, df.toArrow().to_pydict().values()
        ):
            distinct_count = (
                None if data_type == "double" else len(set(values) - {None})
            )
            assert catalog[name, column].data_type == data_type
            assert catalog[name, column][-3:] == (
                len(values),
                values.count(None),
                distinct_count,
            )
    assert catalog["herd_counts", "state_alpha"][:7] == (
        *("intermediate", "herd_counts", "state_alpha", "string"),
        ["annual_panel", "stage_herds"],
        ["herd_consolidation"],
        ["not_null:state_alpha", "relationship:state_alpha"],
    )
    assert catalog["raw_herds", "value"][4:7] == (
        [],
        ["herd_consolidation", "herd_counts", "stage_herds"],
        [],
    )


def test_new_session_queries_partial_warehouse_without_modifying_it(
    spark, half_built, messy_dir
):
    files_before = set(Path(half_built.root).rglob("*"))
    session = spark.newSession()
    assert_matches_sql(
        published.trace_production(session, half_built.root),
        messy_dir,
        load_statement("trace_production"),
    )
    with pytest.raises(FileNotFoundError, match="marts/production_trends"):
        build.query_warehouse(
            session, half_built.root, "SELECT * FROM marts.production_trends"
        )
    with pytest.raises(ParseException):
        build.query_warehouse(session, half_built.root, "DROP VIEW staging.stage_yield")
    assert set(Path(half_built.root).rglob("*")) == files_before


def test_jobs_write_nothing_when_required_relation_is_missing(
    spark, half_built, tmp_path
):
    for command in (
        ["store_failures"],
        ["write_reports", str(tmp_path)],
        ["write_catalog", str(tmp_path)],
    ):
        assert main([command[0], half_built.root, *command[1:]]) == 2
    assert (
        not list(tmp_path.iterdir())
        and not half_built.table(build.AUDIT_LAYER, "check_failures").exists()
    )


def test_views_are_isolated_between_warehouses(spark, half_built, messy_dir, tmp_path):
    write_input(tmp_path, "raw_yield", [make_raw_row("WI", 2020, "MAY", "1,900")])
    JOBS["stage_yield"](spark, str(tmp_path), str(tmp_path / "other"))
    session = spark.newSession()
    query = "SELECT * FROM staging.stage_yield"
    first_df, second_df = (
        build.query_warehouse(session, root, query)
        for root in (half_built.root, str(tmp_path / "other"))
    )
    assert_matches_sql(first_df, messy_dir, load_statement("stage_yield"))
    assert collect_rows(second_df, "state_alpha", "milk_per_cow_lb") == [("WI", 1900.0)]
