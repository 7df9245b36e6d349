"""End-to-end tests that the output of every pipeline stage is reflected in the token store."""

import pytest

import corpus_pipeline
from milkshed.llm.queries import read_table
from milkshed.llm.token_store import TokenStore
from milkshed.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN = range(100)
JUNK = range(100, 140)
COPIES = range(140, 150)
QUOTES = range(150, 155)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Input tables with clean texts, synthetic junk, duplicates of clean texts, and texts quoting the benchmark item."""
    texts = [generate_text(doc_id, 60) for doc_id in CLEAN] + [
        generate_text(doc_id, 60).replace(" ", "### ") for doc_id in JUNK
    ]
    texts += [generate_text(doc_id - 140, 60) + "\n" for doc_id in COPIES]
    texts += [f"{generate_text(doc_id, 60)} {BENCHMARK_ITEM}" for doc_id in QUOTES]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in range(30, 130)]
    rows = [
        {"text": text, "source": "large" if doc_id % 5 else "small"}
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": make_df(spark, labels, "doc_id long, quality int"),
        "benchmark": make_df(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        table.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def run_stages_separately(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir))
    return results


def test_each_stage_drops_expected_documents_and_store_preserves_mix_order(
    spark, data_dir, tmp_path
):
    results = run_stages_separately(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    ids = {
        name: [doc_id for (doc_id,) in collect_rows(result, "doc_id")]
        for name, result in results.items()
    }
    assert sorted(ids["quality"]) == [*CLEAN, *COPIES, *QUOTES]
    assert sorted(ids["near_dedup"]) == [*CLEAN, *QUOTES]
    assert sorted(ids["decontamination"]) == [*CLEAN]
    assert set(ids["mixing"]) < set(CLEAN) and len(set(ids["mixing"])) < len(
        ids["mixing"]
    )

    stored = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert [
        doc_id for (doc_id,) in collect_rows(stored.orderBy("position"), "doc_id")
    ] == ids["mixing"]
    assert sum(part.n_docs for part in TokenStore(str(tmp_path)).parts) == len(
        ids["mixing"]
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            *EDGE_CASE_TEXTS,
            {"doc_id": None, "text": generate_text(0, 60)},
            {"doc_id": 3, "text": "one"},
        ],
    ],
)
def test_stages_preserve_schema_for_empty_and_edge_case_input(spark, data_dir, texts):
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    *filtered, stored = run_stages_separately(spark, docs, data_dir).values()
    assert all(result.dtypes == docs.dtypes for result in filtered)
    assert (
        set(collect_rows(filtered[-1])) <= set(collect_rows(docs))
        and stored.count() == filtered[-1].count()
    )
