"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

The trie is traversed in node pairs, and a pair is pruned as soon as its prefix distance exceeds the maximum.
Spark joins expand the top levels until both nodes of a pair are small, and a single task then traverses the
rest of that pair. Skew is handled by expanding dense regions of the trie for more levels in Spark.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, greatest, lit, shiftrightunsigned

from milkshed.llm.components import contract_to_stars
from milkshed.llm.tasks import skew_aware_lookup
from milkshed.operators.joins import union_by_name
from milkshed.session import get_shuffle_partitions
from milkshed.sources.folders import materialize

FINGERPRINT_BITS = 64
SUBTRIE_LEAVES = 1 << 16

_LEVELS_PER_JOIN = 4
_PAIRS_PER_BATCH = 1 << 16


def find_close_pairs(
    left: np.ndarray,
    right: np.ndarray,
    depth: int,
    prefix_distance: int,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield batches of distinct-fingerprint pairs within ``max_distance`` under two (possibly identical) nodes.

    The nodes are at ``depth`` and contain ``left`` and ``right``. Their prefixes differ in ``prefix_distance`` bits.
    """
    # In a sorted array each node is a contiguous range, and fingerprints whose next bit is 0 come first.
    leaves = np.union1d(left, right)
    cumulative_zeros = np.zeros((FINGERPRINT_BITS, len(leaves) + 1), np.int32)
    for level in range(depth, FINGERPRINT_BITS):
        np.cumsum(
            leaves & np.uint64(1 << (FINGERPRINT_BITS - 1 - level)) == 0,
            out=cumulative_zeros[level, 1:],
        )
    ranges = sorted(
        (leaves.searchsorted(side.min()), leaves.searchsorted(side.max()) + 1)
        for side in (left, right)
    )
    stack = [
        (depth, np.array([*ranges[0], *ranges[1], prefix_distance], np.int32)[:, None])
    ]
    while stack:
        level, pairs = stack.pop()
        # Two single-leaf nodes cannot branch further, so compute their full distance directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaf_pairs = leaves.take(pairs[[0, 2]].compress(is_leaf_pair, axis=1))
        distance = np.bitwise_count(leaf_pairs[0] ^ leaf_pairs[1])
        yield leaf_pairs.compress((distance > 0) & (distance <= max_distance), axis=1)
        if is_leaf_pair.all():
            continue
        a_low, a_high, b_low, b_high, mismatches = pairs.compress(~is_leaf_pair, axis=1)
        zeros = cumulative_zeros[level]
        a_mid = a_low + zeros.take(a_high) - zeros.take(a_low)
        b_mid = b_low + zeros.take(b_high) - zeros.take(b_low)
        same_bit = [
            [a_low, a_mid, b_low, b_mid, mismatches],
            [a_mid, a_high, b_mid, b_high, mismatches],
        ]
        different_bit = [
            [a_low, a_mid, b_mid, b_high, mismatches + 1],
            [a_mid, a_high, b_low, b_mid, mismatches + 1],
        ]
        children = np.concatenate(same_bit + different_bit, axis=1)
        is_candidate = (
            (children[0] < children[1])
            & (children[2] < children[3])
            & (children[0] <= children[2])
            & (children[4] <= max_distance)
        )
        children = children.compress(is_candidate, axis=1)
        stack += [
            (level + 1, chunk)
            for chunk in np.array_split(
                children, children.shape[1] // _PAIRS_PER_BATCH + 1, axis=1
            )
        ]


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, subtrie_leaves: int = SUBTRIE_LEAVES
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    The input must be a materialized table of distinct ``fingerprint`` values. Each task holds two subtries of at
    most ``subtrie_leaves`` leaves each, and emits a spanning forest instead of every matching pair.
    """

    def traverse_subtries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for depth, prefix_distance, *sides in zip(*batch.columns):
                left, right = (side.values.to_numpy().view(np.uint64) for side in sides)
                edges = np.empty((2, 0), np.uint64)
                for matches in find_close_pairs(
                    left, right, depth.as_py(), prefix_distance.as_py(), max_distance
                ):
                    edges = np.concatenate([edges, matches], axis=1)
                    if edges.shape[1] > 4 * subtrie_leaves:
                        edges = contract_to_stars(edges)
                a, b = contract_to_stars(edges).view(np.int64)
                yield pa.record_batch({"a": a, "b": b})

    return _find_subtrie_pairs(fingerprints, max_distance, subtrie_leaves).mapInArrow(
        traverse_subtries, "a long, b long"
    )


def _find_subtrie_pairs(
    fingerprints: DataFrame, max_distance: int, subtrie_leaves: int
) -> DataFrame:
    """Expand the top levels of the trie and return each candidate pair of small nodes with their leaves."""
    spark = fingerprints.sparkSession
    pairs = spark.range(1, numPartitions=1).selectExpr("id AS a", "id AS b")
    leaves = fingerprints.select("fingerprint")
    pairs_by_depth = []
    for depth in range(_LEVELS_PER_JOIN, FINGERPRINT_BITS + 1, _LEVELS_PER_JOIN):
        leaves = leaves.withColumn(
            "node", shiftrightunsigned("fingerprint", FINGERPRINT_BITS - depth)
        )
        nodes = (
            leaves.groupBy("node")
            .count()
            .withColumn("parent", shiftrightunsigned("node", _LEVELS_PER_JOIN))
        )
        for side in ("a", "b"):
            children = nodes.selectExpr(
                f"parent AS {side}", "node", f"count AS {side}_size"
            )
            pairs = (
                pairs.join(children, side).withColumn(side, col("node")).drop("node")
            )
        pairs = materialize(
            pairs.selectExpr("*", "bit_count(a ^ b) AS errors").filter(
                f"a <= b AND errors <= {max_distance}"
            )
        )

        is_small = greatest("a_size", "b_size") <= subtrie_leaves
        subtries = (
            _filter_paired_leaves(pairs.filter(is_small), leaves)
            .groupBy("node")
            .agg(collect_list("fingerprint").alias("leaves"))
        )
        small_pairs = pairs.filter(is_small)
        for side in ("a", "b"):
            small_pairs = small_pairs.join(
                subtries.toDF(side, f"{side}_leaves").hint("merge"), side
            )
        pairs_by_depth.append(small_pairs.withColumn("depth", lit(depth)))
        if pairs.filter(~is_small).isEmpty():
            break
        leaves = materialize(_filter_paired_leaves(pairs.filter(~is_small), leaves))
        pairs = pairs.filter(~is_small).select("a", "b")
    # There are few rows but each is expensive, so set the partition count explicitly to stop Spark from coalescing.
    repartitioned = union_by_name(pairs_by_depth).repartition(
        get_shuffle_partitions(spark), "depth", "a", "b"
    )
    return repartitioned.select("depth", "errors", "a_leaves", "b_leaves")


def _filter_paired_leaves(pairs: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return the leaves whose node appears in at least one pair."""
    nodes = (
        pairs.select("a", "a_size")
        .union(pairs.select("b", "b_size"))
        .toDF("node", "size")
        .distinct()
    )
    return skew_aware_lookup(leaves, nodes, "node", "size")
