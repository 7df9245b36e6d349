"""Approximate nearest neighbours by inner product: multiprobe p-stable LSH, then exact reranking.

Each hash table's buckets are partitioned into cells. A row is routed to its bucket's cell in every table, and a
query to the cells of the buckets it probes. Cells with too many rows or queries are split into tiles, one per task.
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    size,
    xxhash64,
)

from milkshed.llm.pstable import HashTables, UnitSphereTransform, tune_tables
from milkshed.llm.tasks import skew_aware_lookup
from milkshed.llm.texts import sizes_to_offsets, run_starts
from milkshed.session import get_shuffle_partitions
from milkshed.sources.folders import materialize

TILE_ROWS = 1 << 16

_VALUES_PER_BATCH = 1 << 20
_ROUNDING_MARGIN = 1e-12
_SQUARED_NORM_SQL = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    n_tables: int = 12,
    bucket_rows: int = 256,
    sample_size: int = 256,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``, and a query never matches the row with its own id. Scores are
    exact, in double precision, and ties are broken by the smaller id. The hash tables are tuned to reach
    ``target_recall`` on a sample of up to ``sample_size`` queries. A query whose probes return
    fewer than ``k`` rows falls back to brute-force search.

    Rows with a null id are skipped, as are vectors that are null, all zero, or contain a null or non-finite value.
    Shorter vectors are zero-padded. Duplicate rows count once. An id with several vectors is matched on its
    highest-scoring vector and, as a query, uses its lexicographically smallest. An empty input returns an empty
    result. Other columns are ignored.
    """
    # Among identical vectors, only the k + 1 smallest ids can appear in any query's top k. Spark applies this
    # limit in each task before the shuffle, so a very common vector does not become a hot key.
    vector_window = Window.partitionBy("vector").orderBy("vec_id")
    ranked = (
        _filter_valid_vectors(vectors)
        .distinct()
        .withColumn("turn", row_number().over(vector_window))
    )
    rows = materialize(ranked.filter(col("turn") <= k + 1).drop("turn"))
    valid_queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    stats = rows.selectExpr(
        "count(*)", "max(size(vector))", f"sqrt(max({_SQUARED_NORM_SQL}))"
    )
    n_rows, dimensions, radius = stats.first()
    query_dimensions = valid_queries.agg(F.max(size("vector"))).first()[0]
    if not n_rows or not query_dimensions:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    sphere = UnitSphereTransform(max(dimensions, query_dimensions), radius)

    def search(query_df: DataFrame, index: HashTables) -> DataFrame:
        return _search_tiles(
            rows, query_df, index, k, math.ceil(n_rows / tile_rows), tile_rows
        )

    def sample(df: DataFrame) -> DataFrame:
        return df.orderBy(xxhash64("vec_id")).limit(sample_size)

    sample_queries = sample(valid_queries)
    ground_truth = search(sample_queries, HashTables(sphere)).join(
        broadcast(sample_queries.toDF("query_id", "query")), "query_id"
    )
    ground_truth = rows.join(broadcast(ground_truth), "vec_id").toArrow()
    pairs = (
        _to_matrix(ground_truth["query"], sphere),
        _to_matrix(ground_truth["vector"], sphere),
    )
    if not len(ground_truth):
        return search(valid_queries, HashTables(sphere))
    sample_rows = _to_matrix(sample(rows).toArrow()["vector"], sphere)
    index = tune_tables(
        HashTables(sphere, n_tables),
        sample_rows,
        bucket_rows / n_rows,
        pairs,
        target_recall,
    )

    results = materialize(search(valid_queries, index))
    complete_ids = results.filter(col("rank") == k).select("query_id")
    incomplete_queries = valid_queries.join(
        complete_ids, valid_queries.vec_id == complete_ids.query_id, "left_anti"
    )
    if not index.hashes or incomplete_queries.isEmpty():
        return results
    return results.join(complete_ids, "query_id", "left_semi").union(
        search(incomplete_queries, HashTables(sphere))
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # Keep floats as floats to halve the shuffle size; they are losslessly upcast to double before multiplication.
    vector_type = (
        "array<float>"
        if df.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vectors = df.selectExpr(
        "CAST(vec_id AS long) AS vec_id", f"CAST(embedding AS {vector_type}) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, sphere: UnitSphereTransform
) -> np.ndarray:
    matrix = np.zeros((len(vectors), sphere.dimensions))
    has_value = (
        np.arange(sphere.dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search_tiles(
    rows: DataFrame,
    queries: DataFrame,
    index: HashTables,
    k: int,
    n_cells: int,
    tile_rows: int,
) -> DataFrame:
    """Co-partition rows and queries into tiles, then merge the top candidates across all hash tables."""
    sides = [(rows, False, index.home_buckets), (queries, True, index.probed_buckets)]
    routed = [
        df.select(
            "*",
            lit(is_query).alias("asks"),
            _route_to_cells(bucket_fn, index, n_cells).alias("routes"),
        )
        for df, is_query, bucket_fn in sides
    ]
    entries = materialize(routed[0].union(routed[1])).selectExpr(
        "vec_id", "vector", "asks", "inline(routes)"
    )
    grid = entries.groupBy("cell").agg(
        count("*").alias("entries"),
        expr(f"ceil(count_if(NOT asks) / {tile_rows}) AS row_strips"),
        expr(f"ceil(count_if(asks) / {tile_rows}) AS query_strips"),
    )
    tiled = skew_aware_lookup(
        entries,
        materialize(grid.filter("row_strips > 0 AND query_strips > 0")),
        "cell",
        "entries",
    )
    for side, side_predicate in (("row", "NOT asks"), ("query", "asks")):
        strips_sql = f"if({side_predicate}, array(pmod(xxhash64(vec_id), {side}_strips)), sequence(0L, {side}_strips - 1))"
        tiled = tiled.withColumn(f"{side}_strip", explode(expr(strips_sql))).drop(
            f"{side}_strips"
        )

    def rerank(tile: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile, index.sphere, k)

    tile_keys = ["cell", "row_strip", "query_strip"]
    tiles = tiled.repartition(
        get_shuffle_partitions(rows.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    candidates = tiles.applyInArrow(
        rerank, "query_id long, vec_id long, score double"
    ).repartition("query_id")
    merged = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _route_to_cells(
    bucket_fn: Callable[[np.ndarray], np.ndarray], index: HashTables, n_cells: int
) -> Column:
    """Return the cells that each vector is routed to, along with its buckets in each cell."""

    def route_batch(vectors: pa.Array) -> pa.Array:
        buckets = bucket_fn(_to_matrix(vectors, index.sphere))
        cell_ids = (
            buckets % n_cells + n_cells * np.arange(index.tables)[:, None]
        ).reshape(len(vectors), -1)
        order = np.argsort(cell_ids, axis=1, kind="stable")
        cell_ids, buckets = (
            np.take_along_axis(values.reshape(cell_ids.shape), order, axis=1)
            for values in (cell_ids, buckets)
        )
        is_new_cell = np.diff(cell_ids, prepend=-1) != 0
        bucket_lists = pa.ListArray.from_arrays(
            np.append(np.flatnonzero(is_new_cell), is_new_cell.size), buckets.ravel()
        )
        routes = pa.StructArray.from_arrays(
            [cell_ids[is_new_cell], bucket_lists], ["cell", "buckets"]
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_new_cell.sum(axis=1)), routes
        )

    @arrow_udf("array<struct<cell: long, buckets: array<long>>>")
    def route_vectors(vectors: pa.Array) -> pa.Array:
        batch_size = max(
            1,
            _VALUES_PER_BATCH
            // (index.tables * index.probes + index.sphere.dimensions),
        )
        return pa.concat_arrays(
            [
                route_batch(vectors[start : start + batch_size])
                for start in range(0, len(vectors), batch_size)
            ]
        )

    return route_vectors("vector")


def _top_k_in_tile(tile: pa.Table, sphere: UnitSphereTransform, k: int) -> pa.Table:
    """Return each query's top ``k`` rows from the buckets it probes within one tile."""
    rows = tile.filter(pc.invert(tile["asks"]))
    queries = tile.filter(tile["asks"])
    row_ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    row_vectors = _to_matrix(rows["vector"], sphere)
    query_vectors = _to_matrix(queries["vector"], sphere)
    row_buckets, probed_buckets = (
        pc.list_flatten(side["buckets"]).to_numpy() for side in (rows, queries)
    )
    row_order = np.argsort(row_buckets)
    probe_order = np.argsort(probed_buckets)
    probe_query_idx = np.repeat(
        np.arange(len(queries)), pc.list_value_length(queries["buckets"]).to_numpy()
    )[probe_order]
    row_buckets = row_buckets[row_order]
    probed_buckets = probed_buckets[probe_order]

    def select_top_k(
        query_idx: np.ndarray, row_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Unlike a matrix product, this sum rounds identically regardless of a pair's position, so equal vectors tie.
        chunks = np.array_split(
            np.arange(len(query_idx)),
            len(query_idx) * sphere.dimensions // _VALUES_PER_BATCH + 1,
        )
        exact_scores = np.concatenate(
            [
                (query_vectors[query_idx[chunk]] * row_vectors[row_idx[chunk]]).sum(
                    axis=1
                )
                for chunk in chunks
            ]
        )
        order = np.lexsort([row_ids[row_idx], -exact_scores, query_idx])
        order = order[
            np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order]) < k
        ]
        return query_idx[order], row_idx[order], exact_scores[order]

    top_scores = np.full((len(queries), k), -np.inf)
    shortlist = [select_top_k(probe_query_idx[:0], row_order[:0])]
    margins = _ROUNDING_MARGIN * sphere.radius * np.linalg.norm(query_vectors, axis=1)
    for start, end in pairwise([*run_starts(probed_buckets), len(probed_buckets)]):
        members = row_order[
            row_buckets.searchsorted(probed_buckets[start]) : row_buckets.searchsorted(
                probed_buckets[start], "right"
            )
        ]
        for query_idx in np.array_split(
            probe_query_idx[start:end],
            (end - start) * len(members) // _VALUES_PER_BATCH + 1,
        ):
            not_self = query_ids[query_idx, None] != row_ids[members]
            scores = np.where(
                not_self, query_vectors[query_idx] @ row_vectors[members].T, -np.inf
            )
            top_scores[query_idx] = np.partition(
                np.hstack([top_scores[query_idx], scores]), -k, axis=1
            )[:, -k:]
            query_pos, member_pos = np.nonzero(
                not_self
                & (scores >= (top_scores[query_idx, 0] - margins[query_idx])[:, None])
            )
            candidates = (
                query_idx[query_pos],
                members[member_pos],
                scores[query_pos, member_pos],
            )
            shortlist.append(
                select_top_k(*candidates[:2])
                if len(query_pos) > k * len(query_idx)
                else candidates
            )
    query_idx, row_idx, scores = map(np.concatenate, zip(*shortlist))
    meets_cutoff = scores >= top_scores[query_idx, 0] - margins[query_idx]
    query_idx, row_idx, scores = select_top_k(
        query_idx[meets_cutoff], row_idx[meets_cutoff]
    )
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": row_ids[row_idx], "score": scores}
    )
