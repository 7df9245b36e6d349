"""Exact substring deduplication using a distributed suffix array.

Sampled splitters range-partition the suffixes by their leading bytes (see ``suffix_buckets``). Each bucket is
sorted with multikey quicksort, which makes identical windows adjacent, and the windows at both ends of each bucket
are then compared across bucket boundaries. Suffixes are shuffled as runs (see ``suffix_runs``); the result is exact.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    when,
)

from milkshed.llm.suffix_buckets import SuffixBuckets, unpack_records
from milkshed.llm.suffix_runs import SuffixRuns
from milkshed.llm.tasks import (
    join_by_row_key,
    skew_aware_lookup,
    number_duplicate_ids,
    spare_name,
    utf8_bytes,
)
from milkshed.llm.texts import from_byte_matrix
from milkshed.operators.joins import union_by_name
from milkshed.sources.folders import materialize

# A text has fewer than 2^31 bytes, so the higher bits of a position hold the row's index among rows with the same id.
_POSITION_BITS = 31
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, passes: int = 2, **bucket_options
) -> DataFrame:
    """Remove from each ``text`` every ``length``-byte window that also occurs under a smaller ``doc_id``.

    Adds ``removed``, the maximal removed ranges (``start`` and ``end`` byte offsets), and ``kept``, the remaining
    bytes. ``kept`` is binary because a range boundary can fall inside a multi-byte character. Windows are matched
    against the original input, and duplicates within a single document are retained.

    Suffixes are processed in parts, each of which rescans the texts and frees its shuffle files before the next
    begins. Peak shuffle storage is about one shuffle of all suffixes divided by ``passes``, at any corpus size.
    ``bucket_options`` are forwarded to ``SuffixBuckets``.

    Null text is treated as empty. Rows with a null id are excluded from matching and left intact. Rows with the
    same id are each deduplicated on their own text, and never against one another. A very long text is spread
    across buckets like many short ones. Empty input gives empty output. Other columns are preserved, except that
    existing columns with the two output names are overwritten.
    """
    if passes < 1:
        raise ValueError("there must be at least one pass")
    range_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    @arrow_udf("struct<removed: array<struct<start: long, end: long>>, kept: binary>")
    def remove_ranges_udf(texts: pa.Array, packed_ranges: pa.Array) -> pa.Array:
        results = [
            (
                _remove_ranges(text.as_py(), ranges.values.to_numpy())
                if ranges.is_valid
                else None
            )
            for text, ranges in zip(texts, packed_ranges)
        ]
        return pa.array(
            results,
            pa.struct([("removed", pa.list_(range_type)), ("kept", pa.binary())]),
        )

    dup_index_col, ranges_col, result_col = map(
        spare_name, ["repeat", "marks", "result"]
    )
    numbered_df = number_duplicate_ids(docs, dup_index_col)
    position_limit = 1 << _POSITION_BITS
    texts_df = numbered_df.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        (col(dup_index_col) * position_limit).alias("start"),
        utf8_bytes().alias("text"),
    )
    ranges_df = _find_duplicate_ranges(
        texts_df, SuffixRuns(length), passes, bucket_options
    ).selectExpr(
        "doc_id",
        f"start div {position_limit} AS repeat",
        f"start % {position_limit} * {position_limit} + end % {position_limit} AS mark",
    )
    row_ranges_df = (
        ranges_df.repartition("doc_id", "repeat")
        .groupBy("doc_id", "repeat")
        .agg(collect_list("mark").alias(ranges_col))
    )
    joined_df = join_by_row_key(
        numbered_df, dup_index_col, row_ranges_df.hint("merge"), "left"
    )
    # Avoid sending texts with no duplicate ranges to the Python worker.
    joined_df = joined_df.withColumn(
        result_col,
        remove_ranges_udf(when(col(ranges_col).isNotNull(), utf8_bytes()), ranges_col),
    )
    output_cols = {
        "removed": coalesce(col(result_col).removed, array()),
        "kept": coalesce(col(result_col).kept, utf8_bytes()),
    }
    return joined_df.withColumns(output_cols).drop(
        dup_index_col, ranges_col, result_col
    )


def _remove_ranges(
    text: bytes, packed_ranges: np.ndarray
) -> tuple[list[tuple[int, int]], bytes]:
    starts, ends = np.divmod(np.sort(packed_ranges), 1 << _POSITION_BITS)
    ends = np.maximum.accumulate(ends)
    first_indices = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    merged_ranges = list(
        zip(
            starts[first_indices].tolist(),
            np.append(ends[first_indices[1:] - 1], ends[-1]).tolist(),
        )
    )
    gaps = pairwise([(0, 0), *merged_ranges, (len(text), len(text))])
    return merged_ranges, b"".join(
        text[prev_range[1] : next_range[0]] for prev_range, next_range in gaps
    )


def _find_duplicate_ranges(
    texts_df: DataFrame, runs: SuffixRuns, passes: int, bucket_options: dict
) -> DataFrame:
    """Return possibly overlapping byte ranges (``doc_id``, ``start``, ``end``) that exactly cover duplicate windows."""
    buckets = SuffixBuckets(texts_df, runs, **bucket_options)
    match_dfs = []
    for part in buckets.parts(passes):
        with _shuffle_cleanup_enabled(texts_df.sparkSession):
            match_dfs.append(
                materialize(_find_bucket_matches(buckets.gather(part), runs))
            )
    matches_df = union_by_name(match_dfs)
    undecided_df = matches_df.filter("undecided_window IS NOT NULL")
    # A bucket emits a window only for its earliest document, but that one may repeat it often enough to skew the join.
    earliest_df = undecided_df.groupBy("undecided_window").agg(
        F.min("doc_id").alias("earliest"), count("*").alias("uses")
    )
    cross_bucket_df = skew_aware_lookup(
        undecided_df, materialize(earliest_df), "undecided_window", "uses"
    ).filter("doc_id > earliest")
    return union_by_name(
        df.select("doc_id", "start", "end")
        for df in (matches_df.filter("undecided_window IS NULL"), cross_bucket_df)
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _find_bucket_matches(buckets: GroupedData, runs: SuffixRuns) -> DataFrame:
    def find_matches(bucket: pa.Table) -> pa.Table:
        batches = []
        for matches in runs.judge(
            np.concatenate(list(unpack_records(bucket["parcel"], runs)))
        ):
            windows = matches.undecided_windows
            windows = (
                pa.nulls(len(matches.docs), pa.binary())
                if windows is None
                else from_byte_matrix(windows)
            )
            columns = {
                "doc_id": matches.docs,
                "start": matches.starts,
                "end": matches.ends,
            }
            batches.append(pa.record_batch(columns | {"undecided_window": windows}))
        return pa.Table.from_batches(batches).combine_chunks()

    return buckets.applyInArrow(
        find_matches, "doc_id long, start long, end long, undecided_window binary"
    )
