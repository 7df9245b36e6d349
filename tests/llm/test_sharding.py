"""Tests that shards are balanced by bytes, have contiguous slots, and do not depend on input partitioning."""

import zlib
from collections import Counter

from milkshed.llm.queries import document_shards
from milkshed.llm.sharding import shard_documents, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    read_input_rows,
    get_physical_plan,
    collect_rows,
)


def assert_balanced(assignments, num_shards, tolerance=0.01):
    total_size = sum(size for *_, size in assignments)
    max_size = max(size for *_, size in assignments)
    assert {shard for shard, *_ in assignments} <= set(range(num_shards))
    for shard_id in range(num_shards):
        shard_rows = [
            (slot, size) for shard, slot, size in assignments if shard == shard_id
        ]
        assert sorted(slot for slot, _ in shard_rows) == list(range(len(shard_rows)))
        assert abs(
            sum(size for _, size in shard_rows) - total_size / num_shards
        ) <= max(tolerance * total_size / num_shards, max_size)


def test_skewed_text_is_split_across_shards_with_single_exchange(spark):
    docs = make_documents_df(
        spark, [generate_text(seed if seed % 3 else 0, 10) for seed in range(6000)]
    )
    sharded = shard_documents(docs, 8, range_bytes=10_000)
    assert get_physical_plan(sharded).count("Exchange") == 1
    assert_balanced(collect_rows(sharded, "shard", "slot", "size"), 8)
    assert (
        max(Counter(collect_rows(sharded.selectExpr("spark_partition_id()"))).values())
        < 200
    )
    assert_same_rows(
        shard_documents(docs.repartition(5), 8, range_bytes=10_000), sharded
    )


def test_heavily_duplicated_row_is_split_across_shards(spark):
    docs = make_documents_df(
        spark,
        [generate_text(seed, 10) for seed in range(600)]
        + [{"doc_id": 0, "text": "x" * 70}] * 300,
    )
    assert_balanced(collect_rows(shard_documents(docs, 8), "shard", "slot", "size"), 8)


def test_all_edge_case_rows_are_assigned_to_shards(spark):
    duplicates = [
        {"doc_id": 3, "text": "one"},
        {"doc_id": None, "text": "one"},
        {"doc_id": -(2**63), "text": "one"},
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS + duplicates * 2)
    )
    sharded = shard_documents(docs, 5)
    assert_balanced(collect_rows(sharded, "shard", "slot", "size"), 5)
    assert_same_rows(
        sharded.drop("shard", "slot", "size"), docs.drop("shard", "slot", "size")
    )
    assert shard_documents(make_documents_df(spark, []), 8).collect() == []
    assert collect_rows(
        shard_documents(make_documents_df(spark, [None]), 8), "slot", "size"
    ) == [(0, 1)]


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        make_documents_df(spark, [generate_text(seed, 10) for seed in range(90)]),
        str(tmp_path / "shards"),
        3,
    )
    for shard in range(3):
        slots = collect_rows(
            spark.read.parquet(str(tmp_path / "shards" / f"shard={shard}")), "slot"
        )
        assert len(slots) > 20 and slots == [(slot,) for slot in range(len(slots))]


def test_duplicate_texts_share_a_shard_on_sample_data(spark, medium_dir):
    result = collect_rows(
        document_shards(spark, medium_dir),
        "doc_id",
        "text_crc32",
        "shard",
        "slot",
        "size",
    )
    assert_balanced([row[2:] for row in result], 8)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_input_rows(medium_dir, "documents")
    }
    expected = [
        (doc_id, zlib.crc32(text), len(text) + 1) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        [(doc_id, checksum, size) for doc_id, checksum, _, _, size in result], expected
    )
    assert len({row[1:3] for row in result}) == len(set(texts.values()))
