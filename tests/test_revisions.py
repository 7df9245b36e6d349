"""Revision upserts must give the same result regardless of batching, ordering, redelivery or failures."""

import re
import statistics
from datetime import datetime
from itertools import pairwise

import pytest

from milkshed.jobs.build import RawSource, WarehouseBuild
from milkshed.jobs.published import report_stored_marts
from milkshed.jobs.revisions import (
    RevisedRawLayer,
    incremental_trends_refresh,
    ranking_as_of,
    build_revised_warehouse,
    upsert_revisions,
)
from milkshed.operators import joins
from milkshed.operators.groups import MIN_TASK_ROWS
from milkshed.plans.relations import MARTS, RAW, RAW_SERIES
from milkshed.plans.revisions import (
    merge_revision_batch,
    build_revised_relations,
    get_latest_revisions,
    with_null_revision_columns,
)
from milkshed.sources.folders import materialize
from milkshed.sources.inputs import read_input, read_raw
from milkshed.sources.warehouse import Warehouse
from milkshed.statements import load_statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_input_rows,
    make_monthly_rows,
    get_physical_plan,
    make_raw_row,
    collect_rows,
    count_rows_per_task,
    settings,
    write_input,
)


def test_upsert_handles_out_of_order_duplicate_and_failed_batches(
    spark, messy_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    WarehouseBuild(warehouse, RawSource.parquet_tables(messy_dir)).run(RAW_SERIES)
    layer = RevisedRawLayer(warehouse)
    revisions_df = read_input(spark, messy_dir, "revisions")
    newer_df = revisions_df.filter("day(load_time) > 10")
    older_df = revisions_df.filter("day(load_time) <= 10")

    layer.apply(newer_df)
    rows_before_failure = collect_rows(layer.read())
    with pytest.raises(Exception, match="stopped"):
        layer.apply(
            older_df.selectExpr(
                "* EXCEPT (value)", "string(raise_error('stopped')) AS value"
            )
        )
    assert_same_rows(layer.read(), rows_before_failure)

    layer.apply(older_df)
    layer.apply(older_df)
    stored_df = RevisedRawLayer(Warehouse(spark.newSession(), str(tmp_path))).read()
    assert not re.search("Join|Exchange|Aggregate", get_physical_plan(stored_df))
    assert_matches_sql(stored_df, messy_dir, load_statement("upsert_revisions"))


def test_revision_does_not_rewrite_other_series_or_earlier_years(spark, tmp_path):
    data_dir = tmp_path / "in"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for name in RAW_SERIES:
        write_input(
            data_dir,
            name,
            make_monthly_rows("WI", 2023, range(1, 49))
            + make_monthly_rows("CA", 2023, range(1, 49)),
        )

    def run_jobs_and_list_files():
        jobs = (upsert_revisions, incremental_trends_refresh)
        return {
            file
            for job in jobs
            for file in job(spark, str(data_dir), warehouse.root).inputFiles()
        }

    write_input(data_dir, "revisions", [])
    files_before = run_jobs_and_list_files()
    timestamps = dict.fromkeys(("load_time", "received_at"), datetime(2027, 1, 1))
    write_input(
        data_dir,
        "revisions",
        [
            make_raw_row(
                "WI", 2025, "MAY", 7, series="yield", revision_id=1, **timestamps
            )
        ],
        "new",
    )
    rewritten = {
        re.search(r"(\w+)/data-\w+/\w+=(\d+)", file).groups()
        for file in files_before - run_jobs_and_list_files()
    }
    assert rewritten == {
        ("raw_yield", "2025"),
        ("production_trends", "2025"),
        ("production_trends", "2026"),
    }


def test_incremental_trends_refresh_rewrites_only_affected_partitions(
    spark, messy_dir, feed_dir, tmp_path
):
    revisions = read_input_rows(messy_dir, "revisions")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_input(
        feed_dir,
        "revisions",
        [row for row in revisions if row["received_at"].month == 3],
    )
    # A new mart has no revisions applied yet, so the first run must apply them all regardless of `since`.
    incremental_trends_refresh(spark, str(feed_dir), warehouse.root, since="2025-04-01")
    dirs_before = warehouse.table(MARTS, "production_trends").version().folders

    late_rows = [
        row
        for row in revisions
        if row["received_at"].month == 4 and row["state_alpha"] == "CA"
    ]
    write_input(feed_dir, "revisions", late_rows, "late")
    mart_df = incremental_trends_refresh(
        spark, str(feed_dir), warehouse.root, since="2025-04-01"
    )

    assert_matches_sql(mart_df, feed_dir, load_statement("incremental_trends_refresh"))
    dirs_after = warehouse.table(MARTS, "production_trends").version().folders
    first_year = min(row["year"] for row in late_rows)
    assert all(
        directory in dirs_after
        for directory, year in dirs_before.items()
        if year < first_year
    )


@pytest.mark.parametrize("limit", [0, 4000], ids=["full filter", "sparse filter"])
def test_key_set_filters_exactly_when_too_large_to_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(6000).selectExpr(
        "int(id % 3000) AS code", "nullif(id % 3, 0) AS kind"
    )
    matched_df = df.filter("code % 10 = 0")
    for keys_df in (matched_df, matched_df.selectExpr("bigint(code) AS code", "kind")):
        key_set = joins.KeySet.measure(keys_df)
        assert_same_rows(key_set.listed_rows(df), matched_df)
        assert_same_rows(
            joins.union_by_name(key_set.other_rows(df)), df.filter("code % 10 > 0")
        )


def write_many_revisions(data_dir):
    """Write 500 synthetic states per series in two files, in descending code order.

    Every fifth state gets two revisions of its May production value.
    """
    codes = [f"S{i:03d}" for i in reversed(range(500))]
    for name in RAW_SERIES:
        for part, states in {"upper": codes[:250], "lower": codes[250:]}.items():
            write_input(
                data_dir,
                name,
                [make_raw_row(state, 2024, "MAY", 1) for state in states],
                part,
            )
    timestamps = {
        day: dict.fromkeys(("load_time", "received_at"), datetime(2025, 1, day))
        for day in (2, 3)
    }
    revisions = [
        make_raw_row(
            state,
            2024,
            "MAY",
            day,
            series="production",
            revision_id=1000 * day + index,
            **timestamps[day],
        )
        for day in timestamps
        for index, state in enumerate(codes[::5])
    ]
    write_input(data_dir, "revisions", revisions)


@pytest.fixture
def large_feed_dir(spark, tmp_path, monkeypatch):
    """Yield an input directory whose revised cell keys exceed the broadcast limit."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    write_many_revisions(tmp_path / "in")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield str(tmp_path / "in")


def assert_not_shuffled(unrevised_df):
    """Assert that nearly all 400 unrevised rows keep their input file order."""
    codes = collect_rows(unrevised_df, "state_alpha")
    assert (
        len(codes) == 400
        and sum(previous > current for previous, current in pairwise(codes)) > 380
    )


def test_large_batch_merge_does_not_shuffle_unrevised_rows(spark, large_feed_dir):
    stored_df = with_null_revision_columns(
        read_input(spark, large_feed_dir, "raw_production")
    )
    merged_df = merge_revision_batch(
        stored_df, get_latest_revisions(read_input(spark, large_feed_dir, "revisions"))
    )
    assert_same_rows(merged_df.groupBy("value").count(), [("1", 400), ("3", 100)])
    assert_not_shuffled(merged_df.filter("value = '1'"))


def test_upsert_writes_unrevised_rows_without_repartitioning(
    spark, large_feed_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    stored_df = upsert_revisions(spark, large_feed_dir, warehouse.root)
    assert_matches_sql(stored_df, large_feed_dir, load_statement("upsert_revisions"))
    unrevised_df = warehouse.scan_table(RAW, "raw_production").filter("value = '1'")
    rows_per_file_df = (
        unrevised_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(collect_rows(rows_per_file_df, "count")) <= (200,)


def test_revised_warehouse_build_does_not_shuffle_unrevised_rows(spark, large_feed_dir):
    warehouse = build_revised_warehouse(spark, large_feed_dir)
    assert_not_shuffled(
        warehouse.scan_table(RAW, "raw_production").filter("value = '1'")
    )
    reports_df = report_stored_marts(spark, large_feed_dir, warehouse.root)
    assert_matches_sql(
        reports_df, large_feed_dir, load_statement("report_stored_marts")
    )


def test_revision_deduplication_and_merge_keep_task_size_bounded(
    spark, tmp_path, tiny_tasks
):
    # Synthetic states: 15,000 with two May revisions each, plus one skewed key with 10,000.
    common_fields = {
        "series": "yield",
        **dict.fromkeys(("load_time", "received_at"), datetime(2025, 1, 1)),
    }
    revisions = [
        make_raw_row(
            f"S{min(i // 2, 15_000)}", 2024, "MAY", i, revision_id=i, **common_fields
        )
        for i in range(40_000)
    ]
    write_input(tmp_path, "revisions", revisions)
    write_input(tmp_path, "raw_yield", [make_raw_row("S0", 2024, "MAY", 0)])
    expected = [
        *[(f"S{i}", str(2 * i + 1)) for i in range(15_000)],
        ("S15000", "39999"),
    ]

    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        latest_df = get_latest_revisions(read_input(spark, str(tmp_path), "revisions"))
        merged_df = merge_revision_batch(
            with_null_revision_columns(read_input(spark, str(tmp_path), "raw_yield")),
            materialize(latest_df),
        )
        for df in (latest_df, merged_df):
            assert count_rows_per_task(df)[0] <= MIN_TASK_ROWS
            assert_same_rows(df.select("state_alpha", "value"), expected)


def test_merge_shuffles_and_sorts_revised_rows_only_once(spark, messy_dir):
    latest_df = materialize(
        get_latest_revisions(read_input(spark, messy_dir, "revisions"))
    ).filter("series = 'production'")
    plan = get_physical_plan(
        merge_revision_batch(
            with_null_revision_columns(read_input(spark, messy_dir, "raw_production")),
            latest_df,
        )
    )
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)


def test_revised_relations_do_not_shuffle_unrevised_rows(spark, large_feed_dir):
    relations = build_revised_relations(
        read_raw(spark, large_feed_dir), read_input(spark, large_feed_dir, "revisions")
    )
    assert_same_rows(
        relations["raw_production"].groupBy("value").count(), [("1", 400), ("3", 100)]
    )
    assert_not_shuffled(relations["raw_production"].filter("value = '1'"))
