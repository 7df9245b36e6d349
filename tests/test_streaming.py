"""Streaming jobs must match the batch result regardless of arrival order or restarts."""

import random
import time
from datetime import datetime

import pytest

from milkshed.cli import JOBS
from milkshed.session import JobPool
from milkshed.sources.tables import VersionedTable
from milkshed.sources.warehouse import Warehouse
from milkshed.statements import load_statement
from milkshed.streaming.batches import (
    FILES_PER_BATCH_SETTING,
    POLL_INTERVAL_SETTING,
    STREAMS_LAYER,
)
from tests.support import (
    assert_matches_sql,
    read_input_rows,
    make_raw_row,
    collect_rows,
    settings,
    write_input,
)


@pytest.mark.parametrize(
    ("name", "source", "result"),
    [
        ("stream_extract_ingest", "extract_files", "download_ledger"),
        ("stream_current_cells", "revisions", "current_cells"),
        ("stream_trailing_production", "revisions", "trailing_production"),
        ("stream_reconciliation", "revisions", "reconciliation"),
        ("stream_yield_alerts", "revisions", "yield_alerts"),
        ("stream_feed_health", "revisions", "feed_health"),
    ],
)
def test_stream_handles_out_of_order_data_and_mid_batch_failure(
    spark, messy_dir, feed_dir, tmp_path, monkeypatch, name, source, result
):
    rows = read_input_rows(messy_dir, source)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    random.Random(4).shuffle(rows)
    original_commit = VersionedTable._commit

    def run_stream():
        with settings(spark, {FILES_PER_BATCH_SETTING: 1}):
            return JOBS[name](spark, str(feed_dir), warehouse.root)

    def fail_on_result_commit(table, *args):
        if str(table.path).endswith(result):
            raise OSError("stopped")
        return original_commit(table, *args)

    write_input(feed_dir, source, rows[0::3], "first")
    run_stream()
    write_input(feed_dir, source, rows[1::3], "second")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(VersionedTable, "_commit", fail_on_result_commit)
        run_stream()
    write_input(feed_dir, source, rows[2::3] + rows[0::3], "third-with-redeliveries")

    final_df = run_stream()
    assert_matches_sql(final_df, messy_dir, load_statement(name))
    if source == "extract_files":
        for status in ("accepted", "quarantined"):
            assert [
                (warehouse.scan_table(STREAMS_LAYER, f"{status}_records").count(),)
            ] == collect_rows(final_df.groupBy().sum(status))


@pytest.mark.parametrize("name", ["current_cells", "reconciliation", "feed_health"])
def test_micro_batch_does_not_read_or_rewrite_other_periods(
    spark, feed_dir, tmp_path, name
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def ingest_revision(year):
        timestamps = dict.fromkeys(("load_time", "received_at"), datetime(year, 6, 1))
        row = make_raw_row(
            "WI", year, "MAY", year, series="production", revision_id=year, **timestamps
        )
        write_input(feed_dir, "revisions", [row], f"of-{year}")
        return JOBS[f"stream_{name}"](spark, str(feed_dir), warehouse.root)

    count_before = ingest_revision(2030).count()
    existing_files = list(
        (tmp_path / "warehouse").glob(f"streams/{name}_facts/**/*.parquet")
    )
    # Corrupt the existing files so that the batch fails if it reads any of them.
    for file in existing_files:
        file.write_bytes(b"unreadable")
    assert existing_files and ingest_revision(2031).count() == count_before + 1
    active_files = warehouse.scan_table(STREAMS_LAYER, f"{name}_facts").inputFiles()
    assert {file.name for file in existing_files} < {
        file.rpartition("/")[2] for file in active_files
    }


def test_stream_initializes_from_snapshot_when_source_is_empty(spark, feed_dir):
    result_df = JOBS["stream_trailing_production"](spark, str(feed_dir))
    write_input(feed_dir, "revisions", [])
    assert_matches_sql(
        result_df, feed_dir, load_statement("stream_trailing_production")
    )


def test_polling_stream_runs_until_stopped(spark, messy_dir, feed_dir):
    rows = read_input_rows(messy_dir, "revisions")
    with settings(spark, {POLL_INTERVAL_SETTING: "1 second"}), JobPool(spark) as pool:
        future = pool.submit(JOBS["stream_feed_health"], spark, str(feed_dir))
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for half in (0, 1):
                write_input(feed_dir, "revisions", rows[half::2], f"half-{half}")
                # The first call may return after a poll that started just before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), messy_dir, load_statement("stream_feed_health"))
