"""Table commits must be atomic, and scratch data must go to the configured checkpoint directory."""

import pytest

from milkshed.operators.upserts import MAX_APPENDED_DIRS, append_new_rows, upsert_table
from milkshed.sources.folders import materialize, create_scratch_path
from milkshed.sources.tables import MAX_RETAINED_VERSIONS, Layout, VersionedTable
from milkshed.sources.warehouse import TableSource, View, Warehouse
from tests.support import assert_same_rows, collect_rows, settings


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "numbers"))


def test_failed_initial_write_does_not_create_table(spark, table):
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9, numPartitions=1).filter("id < 8 OR raise_error('stopped')")
        )
    assert not table.exists() and not table.path.names("*")
    with pytest.raises(FileNotFoundError, match="no table has been published"):
        table.read()


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9, numPartitions=3).filter("id < 8 OR raise_error('stopped')")
        )
    assert_same_rows(VersionedTable(spark, str(table.path)).read(), [(0,), (1,)])


@pytest.mark.parametrize("width", [8, 2003])
def test_upsert_rewrites_only_affected_partitions_for_any_shuffle_partition_count(
    spark, table, width
):
    with settings(spark, {"spark.sql.shuffle.partitions": width}):
        table.store(
            spark.range(100).selectExpr("id", "'old' AS mark"), Layout("id div 10")
        )
        files_before = set(table.read().inputFiles())
        upsert_table(
            table,
            spark.range(5, 6),
            spark.range(5, 6).selectExpr("id", "explode(array('a', 'b')) AS mark"),
        )
    files_after = set(table.read().inputFiles())
    assert (len(files_before), len(files_after), len(files_before - files_after)) == (
        10,
        10,
        1,
    )
    assert_same_rows(
        table.read(), [(i, "old") for i in range(100) if i != 5] + [(5, "a"), (5, "b")]
    )
    assert table.read([0]).count() == 11


def test_merge_fails_on_concurrent_write(spark, table):
    table.replace(spark.range(1))

    def simulate_concurrent_write(stored_df):
        VersionedTable(spark, str(table.path)).replace(spark.range(7, 8))
        return stored_df

    with pytest.raises(FileExistsError):
        table.merge([0], simulate_concurrent_write)
    assert collect_rows(table.read()) == [(7,)]


def test_append_skips_existing_ids(spark, table):
    for start in (0, 2, 2):
        append_new_rows(table, spark.range(start, start + 3), "id")
    assert_same_rows(table.read(), [(i,) for i in range(5)])


def test_repeated_appends_keep_directory_count_bounded(spark, table):
    for i in range(MAX_APPENDED_DIRS + 2):
        append_new_rows(table, spark.range(i, i + 1, numPartitions=1), "id")
        assert len(table.version().folders) <= MAX_APPENDED_DIRS
    assert table.read().count() == MAX_APPENDED_DIRS + 2


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    table.replace(spark.range(40), Layout("id % 4"))
    for _ in range(2):
        table.append(spark.range(1))
    table.compact(max_folders=3)
    assert len(table.version().folders) == 6
    table.compact(max_folders=2)
    assert len(table.version().folders) == 4
    assert_same_rows(table.read(), [(i,) for i in (0, 0, *range(40))])


def test_writer_cleans_up_only_its_own_old_versions(spark, table):
    first_run_df = VersionedTable(spark, str(table.path)).replace(spark.range(1))
    for size in range(MAX_RETAINED_VERSIONS + 2):
        table.replace(spark.range(size, numPartitions=1))
    assert len(table.superseded_folders()) == MAX_RETAINED_VERSIONS
    assert collect_rows(first_run_df) == [(0,)]


def test_view_stores_no_data_and_reflects_source_updates_across_sessions(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish_table(spark.range(2), None, "loose")
    warehouse.publish_view(
        View(["-id AS negated"], "id > 0"),
        TableSource(None, "loose"),
        "staging",
        "negative",
    )
    warehouse.publish_table(spark.range(3), None, "loose")
    assert_same_rows(
        Warehouse(spark.newSession(), str(tmp_path)).scan_table("staging", "negative"),
        [(-1,), (-2,)],
    )
    assert list(tmp_path.glob("main/loose/*/*.parquet")) and not list(
        tmp_path.glob("staging/**/*.parquet")
    )


def test_materialize_writes_stable_rows_to_checkpoint_dir(spark):
    df = materialize(spark.range(5).selectExpr("uuid() AS token"))
    assert_same_rows(df, df)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    assert all(
        checkpoint_dir in file and "/milkshed-" in file for file in df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_outside_local_mode(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(session.conf, "get", lambda name, default=None: default)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="spark.checkpoint.dir"
    ):
        patch.setattr(session.sparkContext, "master", "yarn")
        create_scratch_path(session, "rows")
    assert create_scratch_path(session, "rows").startswith("file://")
