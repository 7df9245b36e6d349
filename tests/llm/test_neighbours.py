"""Tests for LSH nearest-neighbour search against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from milkshed.llm.neighbours import nearest_neighbours
from milkshed.llm.pstable import (
    HashTables,
    UnitSphereTransform,
    perturbation_sets,
    tune_tables,
)
from milkshed.llm.queries import embedding_neighbours
from tests.support import make_df, collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(result, vectors, query_ids, k):
    """Return recall@k against the exact neighbours, and assert that every rank and score is correct."""
    neighbours_by_query, hits = {}, 0
    for query_id, rank, vec_id, score in sorted(collect_rows(result)):
        neighbours_by_query.setdefault(query_id, []).append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], rel=1e-12, abs=1e-12
        )
    assert list(neighbours_by_query) == list(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert len(neighbours) == k and neighbours == sorted(neighbours)
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k].tolist())
        )
    return hits / (k * len(neighbours_by_query))


def test_perturbation_sets_are_valid_distinct_and_sorted_by_expected_distance():
    sets = perturbation_sets(4, 1000)
    assert len(np.unique(sets, axis=0)) == len(sets) == 3**4 and not sets[0].any()
    assert not (sets & sets[:, ::-1]).any()
    assert (np.diff(sets @ (np.arange(1, 9) * np.arange(2, 10))) >= 0).all()


def test_tuned_tables_reach_high_recall_on_unseen_queries_with_few_candidates():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(500, 32)), 20, axis=0) + 0.25 * rng.normal(
        size=(10_000, 32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    pairs = (points[0:5000:20], points[1:5000:20])
    tables = tune_tables(
        HashTables(UnitSphereTransform(32, 1.0), tables=8),
        points[::40],
        0.0005,
        pairs,
        recall=0.97,
    )
    home_buckets = tables.home_buckets(points)
    probed_buckets = tables.probed_buckets(points[5000::20])
    candidates = np.array(
        [
            (home_buckets == query_buckets).any(axis=(1, 2))
            for query_buckets in probed_buckets
        ]
    )
    assert tables.probes > 1 and candidates.mean() < 0.1
    assert candidates[np.arange(250), np.arange(5001, 10_000, 20)].mean() >= 0.9


def test_recall_with_varying_norms_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(3000, 16)) * rng.lognormal(0, 0.5, (3000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = 2 * vectors[0]
    df = make_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    result = nearest_neighbours(
        df,
        df.filter("vec_id % 10 = 0"),
        10,
        bucket_rows=32,
        sample_size=100,
        tile_rows=250,
    )
    assert compute_recall(result, vectors, range(0, 3000, 10), 10) >= 0.9


def test_recall_on_sample_embeddings(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(
            embedding_neighbours(spark, medium_dir),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 1.0]),
        (13, [2.0, 0.0]),
        (12, [2.0]),
        (11, [-1.0, 0.0]),
        (11, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    df = make_df(
        spark, [*enumerate(invalid_vectors), *valid_vector_rows], EMBEDDINGS_SCHEMA
    ).selectExpr("*", "'mine' AS vector", "0 AS rank")
    result = nearest_neighbours(df, df.filter("vec_id <= 10"), 20)
    assert sorted(collect_rows(result)) == [
        (10, 1, 12, 2.0),
        (10, 2, 13, 2.0),
        (10, 3, 11, -1.0),
    ]
    for subset_df in (df.filter("vec_id < 10"), df.filter("vec_id = 10")):
        empty_result = nearest_neighbours(subset_df, subset_df, 20)
        assert empty_result.dtypes == result.dtypes and empty_result.isEmpty()
