"""Tests for the physical plan properties that determine scalability."""

import re
from collections import Counter
from datetime import datetime

import pytest

from milkshed.cli import JOBS
from milkshed.jobs.tables import derive_relations
from milkshed.operators.groups import DEFAULT_MAX_GROUP_ROWS, MIN_TASK_ROWS
from milkshed.plans.observations import SOURCE_CELL_KEY
from milkshed.plans.profiling import find_duplicate_cells
from milkshed.plans.quality import check_relation
from milkshed.plans.relations import RELATIONS
from milkshed.plans.revisions import build_revised_relations
from milkshed.series import ALL_SERIES, MONTHLY_SERIES
from milkshed.sources.folders import materialize
from milkshed.sources.inputs import read_input, read_raw
from milkshed.statements import load_statement
from tests.support import (
    assert_matches_sql,
    count_spark_jobs,
    make_monthly_rows,
    get_physical_plan,
    make_raw_row,
    collect_rows,
    count_rows_per_task,
    settings,
    write_input,
)


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield


def test_trends_mart_uses_one_shuffle_and_no_join_after_counting_states(
    spark, small_dir
):
    plan = get_physical_plan(derive_relations(spark, small_dir)["production_trends"])
    assert (plan.count("Exchange"), plan.count("FileScan"), plan.count("Join")) == (
        1,
        3,
        0,
    )


def write_unskewed_states(data_dir):
    for series in MONTHLY_SERIES:
        rows = [
            row
            for state in ("CA", "WI")
            for row in make_monthly_rows(state, 2015, range(36))
        ]
        write_input(data_dir, series.raw_table, rows)


def test_moderate_duplication_does_not_change_trends_job_count(spark, tmp_path):
    def count_trends_jobs():
        return count_spark_jobs(
            spark, lambda: JOBS["production_trends"](spark, str(tmp_path))
        )

    write_unskewed_states(tmp_path)
    baseline_job_count = count_trends_jobs()
    write_input(
        tmp_path, "raw_production", [make_raw_row("CA", 2015, "MAY", 4)] * 70, "copies"
    )
    assert count_trends_jobs() == baseline_job_count


def test_only_state_with_join_fanout_is_split_across_tasks(spark, tmp_path):
    write_unskewed_states(tmp_path)
    for series in MONTHLY_SERIES:
        duplicate_key_rows = [
            make_raw_row("TX", year, "MAY", value)
            for year in range(2015, 2025)
            for value in range(33)
        ]
        write_input(tmp_path, series.raw_table, duplicate_key_rows, "repeats")

    for name in ("monthly_panel", "production_trends"):
        df = derive_relations(spark, str(tmp_path))[name]
        rows_per_task = count_rows_per_task(df)
        assert (
            sum(rows_per_task) == 10 * 33**3 + 72
            and rows_per_task[0] <= DEFAULT_MAX_GROUP_ROWS
        )
        scratch_files = [file for file in df.inputFiles() if "/rows-" in file]
        scratch_df = spark.read.schema("state_alpha string").parquet(*scratch_files)
        assert set(collect_rows(scratch_df.dropna().distinct())) == {("TX",)}


def test_row_and_key_checks_share_one_table_scan(spark, small_dir):
    assert (
        get_physical_plan(
            check_relation("raw_yield", derive_relations(spark, small_dir))
        ).count("FileScan")
        == 1
    )


def test_predicate_pushdown_and_column_pruning(spark, small_dir):
    county_plan = get_physical_plan(JOBS["county_peer_ranking"](spark, small_dir))
    assert (
        "EqualTo(agg_level_desc,COUNTY)" in county_plan
        and "EqualTo(reference_period_desc,YEAR)" in county_plan
    )
    assert "footnote" not in county_plan
    assert "In(state_alpha, [CA,ID,TX,WI])" in get_physical_plan(
        JOBS["production_pivot"](spark, small_dir)
    )
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(JOBS["distinct_states"](spark, small_dir)),
    )
    assert set(read_schemas) == {"reference_period_desc:string,state_alpha:string"}


@pytest.mark.parametrize(
    "name",
    [
        "kpi_snapshot",
        "report_labels",
        "snapshot_diff",
        "calendar_trends",
        "forecast_production",
        "detect_series_breaks",
        "cluster_peer_groups",
        "coverage_adjusted_yield",
        "disaggregate_quarters",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_dir, name):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        get_physical_plan(JOBS[name](spark, small_dir)),
    )


def test_find_duplicate_cells_bounds_task_size_and_fully_counts_hot_key(
    spark, tiny_tasks
):
    null_columns = [
        f"string(NULL) AS {name}"
        for name in ("source_desc", *SOURCE_CELL_KEY)
        if name != "year"
    ]
    df = spark.range(250_000).selectExpr(
        *null_columns,
        "int(least(id div 2, 100000)) AS year",
        "nullif(id % 3, 0) AS value",
    )
    duplicates_df = find_duplicate_cells(materialize(df))
    assert Counter(collect_rows(duplicates_df, "row_count", "distinct_values")) == {
        (2, 2): 100_000,
        (50_000, 3): 1,
    }
    assert count_rows_per_task(duplicates_df)[0] <= MIN_TASK_ROWS


def write_many_states(data_dir):
    """Write 12 months of data and one revision for each of 2,000 synthetic states."""
    states = [f"S{i}" for i in range(2000)]
    received_at = datetime(2025, 1, 1)
    for series in ALL_SERIES:
        write_input(
            data_dir,
            series.raw_table,
            [
                row
                for state in states
                for row in make_monthly_rows(state, 2024, range(12))
            ],
        )
    revision_fields = {
        "series": "yield",
        "load_time": received_at,
        "received_at": received_at,
    }
    revisions = [
        make_raw_row(state, 2024, "MAY", 99, revision_id=i, **revision_fields)
        for i, state in enumerate(states)
    ]
    write_input(data_dir, "revisions", revisions)


def test_revised_states_are_recomputed_with_bounded_task_size(
    spark, tmp_path, tiny_tasks
):
    write_many_states(tmp_path)
    revisions_df = read_input(spark, str(tmp_path), "revisions")
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        recomputed_df = build_revised_relations(
            read_raw(spark, str(tmp_path), MONTHLY_SERIES), revisions_df
        )["production_trends"]
        rows_per_task = count_rows_per_task(recomputed_df)
        mart_df = JOBS["incremental_trends_refresh"](spark, str(tmp_path))
    assert sum(rows_per_task) == 24_000 and rows_per_task[0] <= MIN_TASK_ROWS
    assert_matches_sql(mart_df, tmp_path, load_statement("incremental_trends_refresh"))


def test_trends_mart_is_partitioned_by_size_regardless_of_shuffle_partitions(
    spark, tmp_path, tiny_tasks
):
    write_many_states(tmp_path)
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        mart_df = JOBS["production_trends"](spark, str(tmp_path))
    assert (
        max(Counter(collect_rows(mart_df.selectExpr("input_file_name()"))).values())
        <= MIN_TASK_ROWS
    )
    assert_matches_sql(mart_df, tmp_path, load_statement("production_trends"))


@pytest.mark.parametrize(
    "long_history", [0, 30], ids=["ordinary states", "one oversized state"]
)
def test_trends_from_materialized_panel_are_partitioned_by_size(
    spark, tmp_path, tiny_tasks, long_history
):
    write_many_states(tmp_path)
    write_input(
        tmp_path,
        "raw_production",
        make_monthly_rows("TX", 2020, range(long_history)),
        "long",
    )
    panel_df = materialize(derive_relations(spark, str(tmp_path))["monthly_panel"])
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        mart_df = materialize(RELATIONS["production_trends"].build(panel_df))
    rows_per_file = Counter(
        collect_rows(
            mart_df.where("state_alpha <> 'TX'").selectExpr("input_file_name()")
        )
    )
    # Allow some slack because hash partitioning distributes the states slightly unevenly.
    assert (
        rows_per_file.total() == 24_000
        and max(rows_per_file.values()) <= 1.2 * MIN_TASK_ROWS
    )
    assert_matches_sql(mart_df, tmp_path, load_statement("production_trends"))
