"""Tests for the join and row-numbering helpers that the operators use to handle skewed keys."""

from milkshed.cli import main
from milkshed.llm.queries import COMMANDS
from milkshed.llm.tasks import MIN_HOT_KEY_ROWS, skew_aware_lookup, number_duplicate_ids
from milkshed.operators import joins
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    count_rows_per_task,
    settings,
)


def test_lookup_result_is_independent_of_which_keys_are_broadcast(spark):
    keys = [None, 1, 1, 1, 1, 2, 2, 3] * MIN_HOT_KEY_ROWS + [4]
    df = make_df(spark, [(key,) for key in keys], "key long")
    lookup_rows = [(key, f"is {key}", keys.count(key)) for key in (None, 1, 2, 3)]
    lookup_df = make_df(spark, lookup_rows, "key long, name string, n long")
    for hot_keys in (1, 3, 4):
        assert_same_rows(
            skew_aware_lookup(df, lookup_df, "key", "n", hot_keys),
            [(key, f"is {key}") for key in keys[:-1]],
        )


def test_hot_keys_are_broadcast_up_to_size_limit_without_shuffling_their_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    df = spark.range(9000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 50) AS key"
    )
    lookup_df = df.groupBy("key").count().selectExpr("*", "coalesce(key, -1) AS value")
    unoptimized_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, unoptimized_conf):
        joined = skew_aware_lookup(df, lookup_df, "key", "count")
        assert_same_rows(joined, df.selectExpr("*", "coalesce(key, -1)"))
        assert count_rows_per_task(joined)[0] < 1500


def test_duplicate_id_numbering_is_independent_of_partitioning(spark, tiny_tasks):
    rows = (
        [{"doc_id": None, "text": f"{i % 7}"} for i in range(60)]
        + [{"doc_id": 1}] * 2
        + [{"doc_id": 2}]
    )
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    numbered = collect_rows(number_duplicate_ids(docs, "number"))
    assert_same_rows([row[:-1] for row in numbered], docs)
    assert_same_rows(
        [(row[0], row[-1]) for row in numbered],
        [*[(None, n) for n in range(60)], (1, 0), (1, 1), (2, 0)],
    )
    assert_same_rows(number_duplicate_ids(docs.repartition(5), "number"), numbered)


def test_numbering_skips_join_when_ids_are_unique(spark):
    assert "Join" not in get_physical_plan(
        number_duplicate_ids(make_documents_df(spark, ["one", "two"]), "number")
    )


def test_operator_runs_as_cli_command(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "document_shards",
                small_dir,
                "--save",
                str(tmp_path / "shards"),
                "--show",
                "0",
            ],
            COMMANDS,
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "shards")).select("shard").distinct().count()
        == 8
    )
