"""Tests that source mixing reaches its target shares by Poisson sampling, in an order determined only by the seed."""

import math
from collections import Counter

import numpy as np
import pytest

from milkshed.llm.mixing import mix_sources, build_mixing_plan, poisson_cdf_table
from milkshed.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def corpus(spark):
    """8,000 10-byte ``web`` documents, 1,000 20-byte ``books`` documents, and 1,000 20-byte ones with a null source."""
    source_expr = (
        "CASE WHEN id < 8000 THEN 'web' WHEN id < 9000 THEN 'books' END AS source"
    )
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "repeat('x', IF(id < 8000, 9, 19)) AS text", source_expr
    )


@pytest.mark.parametrize("mean", [1e-9, 0.3, 4.0, 2500.0])
def test_cdf_table_matches_poisson_distribution(mean):
    min_count, cdf = poisson_cdf_table(mean)
    counts = range(min_count, min_count + len(cdf))
    pmf = [
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in counts
    ]
    assert cdf == pytest.approx(np.cumsum(pmf), abs=1e-9) and cdf[-1] == 1


def test_mixing_plan_converts_weights_to_sampling_rates(corpus):
    plan = build_mixing_plan(corpus, {"web": 1, "books": 3, "absent": 9}, epochs=2)
    expected = [
        ("web", 8000, 80_000, 0.25, 0.75),
        ("books", 1000, 20_000, 0.75, 9.0),
        (None, 1000, 20_000, 0.0, 0.0),
    ]
    assert_same_rows(plan, expected)
    assert_same_rows(
        build_mixing_plan(corpus).select("source", "rate"),
        [("web", 0.75), ("books", 1.5), (None, 1.5)],
    )
    for invalid_weights in ({"web": -1}, {"absent": 1}):
        with pytest.raises(ValueError):
            build_mixing_plan(corpus, invalid_weights)


def test_copy_counts_are_poisson_and_shuffle_is_global_and_deterministic(corpus):
    weights = {"web": 2, "books": 3, None: 1}
    mixed = collect_rows(mix_sources(corpus, weights), "doc_id", "copy", "shuffle_key")
    counts = np.bincount([doc_id for doc_id, *_ in mixed], minlength=10_000)
    for source_counts, rate in (
        (counts[:8000], 0.5),
        (counts[8000:9000], 3.0),
        (counts[9000:], 1.0),
    ):
        assert source_counts.mean() == pytest.approx(
            rate, abs=4 * math.sqrt(rate / len(source_counts))
        )
        assert source_counts.var() == pytest.approx(rate, rel=0.2)
        assert (source_counts == 0).mean() == pytest.approx(math.exp(-rate), abs=0.05)
    assert sorted(row[:2] for row in mixed) == [
        (doc_id, copy) for doc_id, n in enumerate(counts) for copy in range(n)
    ]
    assert mixed == sorted(mixed, key=lambda row: row[2])
    assert (np.abs(np.corrcoef(np.array(mixed).T)[2, :2]) < 0.05).all()
    assert (
        collect_rows(
            mix_sources(corpus.repartition(7), weights), "doc_id", "copy", "shuffle_key"
        )
        == mixed
    )
    assert (
        collect_rows(
            mix_sources(corpus, weights, seed=1), "doc_id", "copy", "shuffle_key"
        )
        != mixed
    )


def test_heavily_upsampled_document_is_globally_sorted_across_partitions(spark):
    mixed = mix_sources(make_documents_df(spark, ["x" * 999]), epochs=5000).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    copies, keys, partition_ids = zip(
        *collect_rows(mixed, "copy", "shuffle_key", "task")
    )
    assert 4700 < len(copies) < 5300 and sorted(copies) == list(range(len(copies)))
    assert list(keys) == sorted(keys) and len(set(partition_ids)) > 1


def test_duplicate_rows_are_sampled_independently_with_distinct_shuffle_keys(spark):
    keys = collect_rows(
        mix_sources(make_documents_df(spark, [{"doc_id": None, "text": "x"}] * 2000)),
        "shuffle_key",
    )
    assert 1800 < len(set(keys)) == len(keys) < 2200


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, {"doc_id": None}, {"doc_id": 3, "text": "one"}]
        )
    )
    mixed = mix_sources(docs, epochs=30, annotate=False)
    counts = Counter(collect_rows(mixed))
    assert mixed.columns == docs.columns and set(counts) == set(collect_rows(docs))
    assert counts.most_common(1)[0][0] == collect_rows(docs)[3]
    assert dict(mix_sources(docs).dtypes)["copy"] == "bigint"
    assert mix_sources(make_documents_df(spark, [])).collect() == []


def test_source_mix_preserves_size_and_all_sources_on_sample_data(spark, medium_dir):
    source_counts = Counter(collect_rows(source_mix(spark, medium_dir), "source"))
    assert len(source_counts) == 20 and 880 < source_counts.total() < 1140
