"""Range-partition suffix run records into any number of small buckets using sampled splitters.

Records are shuffled in compressed blocks (the ``parcel`` column). Writing one block for each of millions of buckets
would make the blocks tiny, so each task partitions into at most ``fan_out`` ranges, and further shuffles subdivide
each range. The splitters remain a distributed table, and each task receives only the ones it needs.

Input texts have a ``doc_id``, their bytes in ``text``, and the position of the first byte in ``start``.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    spark_partition_id,
)

from milkshed.llm.suffix_runs import SuffixRuns
from milkshed.llm.tasks import MAX_TASKS
from milkshed.llm.texts import buffers, from_byte_matrix, run_starts
from milkshed.operators.groups import Groups, SlicedGroups
from milkshed.operators.joins import union_by_name
from milkshed.sources.folders import materialize

BUCKET_RECORDS = 1 << 18
FAN_OUT = 1 << 10

_SAMPLES_PER_BUCKET = 64
_RECORDS_PER_BATCH = 1 << 18
_PACKED_RECORDS_SCHEMA = "bucket long, parcel binary"


class SuffixBuckets:
    """A range partitioning of the suffix run records of a set of texts.

    Each bucket holds about ``bucket_records`` records, however frequent a passage is, because splitters also
    distinguish between runs with identical content.
    """

    def __init__(
        self,
        texts_df: DataFrame,
        runs: SuffixRuns,
        bucket_records: int = BUCKET_RECORDS,
        fan_out: int = FAN_OUT,
    ):
        if fan_out < 2:
            raise ValueError("a task must deal into at least two ranges")
        self._texts = texts_df
        self._runs = runs
        self._fan_out = fan_out
        self._splitters = _sample_splitters(texts_df, runs, bucket_records)
        self._count = self._splitters.count() + 1

    def parts(self, parts_per_shuffle: int) -> list[range]:
        """Split the buckets into ``parts_per_shuffle`` parts per shuffle a part needs, or fewer to avoid idle cores."""
        num_shuffles = next(
            depth
            for depth in count(1)
            if self._fan_out**depth * parts_per_shuffle * depth >= self._count
        )
        parallelism = self._texts.sparkSession.sparkContext.defaultParallelism
        part_size = max(
            math.ceil(self._count / (parts_per_shuffle * num_shuffles)), 2 * parallelism
        )
        return [
            range(start, min(start + part_size, self._count))
            for start in range(0, self._count, part_size)
        ]

    def gather(self, buckets: range) -> GroupedData:
        """Scan the texts and return the compressed records of a contiguous range of buckets, grouped by bucket."""
        num_buckets = len(buckets)
        bucket = col("bucket")
        splitters_df = self._splitters.withColumn(
            "bucket", bucket - buckets.start
        ).filter(bucket.between(0, num_buckets))
        span = next(
            self._fan_out**depth
            for depth in count()
            if self._fan_out ** (depth + 1) >= num_buckets
        )
        top_splitters = (
            splitters_df.filter((bucket % span == 0) | (bucket == num_buckets))
            .toArrow()["record"]
            .to_pylist()
        )
        bounds = [b""] * (buckets.start == 0) + sorted(top_splitters)
        packed_df = _partition_into_buckets(
            self._texts, self._runs, bounds, range(0, num_buckets, span)
        )

        num_tasks = min(num_buckets, MAX_TASKS)
        task_id = expr(f"int(bucket * {num_tasks} div {num_buckets})")
        while span > 1:
            step = span // self._fan_out
            num_salts = math.ceil(span * num_tasks / num_buckets)
            next_level_df = splitters_df.filter(
                (bucket < num_buckets) & (bucket % step == 0) & (bucket % span > 0)
            )
            by_range = next_level_df.groupBy((bucket - bucket % span).alias("bucket"))
            range_splitters_df = by_range.agg(collect_list("record").alias("guide"))
            packed_df = _refine_buckets(
                _salt_ranges(
                    packed_df, range_splitters_df, task_id, num_salts, num_tasks
                ),
                self._runs,
                step,
            )
            span = step
        return (
            packed_df.withColumn("task", task_id)
            .repartitionById(num_tasks, "task")
            .groupBy("task", "bucket")
        )


def unpack_records(
    compressed_blocks: Iterable[pa.BinaryScalar], runs: SuffixRuns
) -> Iterator[np.ndarray]:
    """Decompress each block and yield its records."""
    decompressor = zstandard.ZstdDecompressor()
    for block in compressed_blocks:
        yield np.frombuffer(
            decompressor.decompress(block.as_buffer()), np.uint8
        ).reshape(-1, runs.width)


def _records(
    batches: Iterator[pa.RecordBatch], runs: SuffixRuns
) -> Iterator[np.ndarray]:
    for batch in batches:
        yield from runs.records(
            *buffers(batch["text"]),
            batch["doc_id"].to_numpy(),
            batch["start"].to_numpy(),
        )


def _sample_splitters(
    texts_df: DataFrame, runs: SuffixRuns, bucket_records: int
) -> DataFrame:
    """Return the lower-bound ``record`` of every ``bucket`` except the first.

    Samples the runs that start in short, evenly spaced intervals of the texts, so every run is equally likely to
    be selected. Only those intervals are sent to Python, with enough context to keep their runs complete.
    """
    sample_length = round(runs.mean_windows)
    stride = (
        max(
            sample_length * bucket_records // _SAMPLES_PER_BUCKET,
            sample_length + runs.reach + runs.length,
        )
        | 1
    )
    phase_expr = f"pmod(xxhash64(doc_id), {stride})"
    offsets_df = texts_df.selectExpr(
        "*",
        f"pmod({sample_length - 1} - start - {phase_expr}, {stride}) - {sample_length - 1} AS first",
    )
    context_expr = f"substring(text, int(greatest(at, 1)), {sample_length + runs.reach + runs.length})"
    chunk_expr = f"struct(start + greatest(at - 1, 0) AS start, {context_expr} AS text)"
    explode_expr = f"inline(transform(sequence(first, length(text) - 1, {stride}), at -> {chunk_expr}))"
    chunks_df = offsets_df.filter("first < length(text)").selectExpr(
        "doc_id", explode_expr
    )

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _records(batches, runs):
            yield pa.record_batch(
                [from_byte_matrix(records), *runs.places(records)],
                ["record", "start", "doc_id"],
            )

    def add_rank(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.with_totals_before(df, {"rank": lit(1)}, ["record"])

    candidates_df = chunks_df.mapInArrow(
        extract_records, "record binary, start long, doc_id long"
    )
    sampled_df = candidates_df.filter(
        f"(start + {phase_expr}) % {stride} < {sample_length}"
    ).selectExpr("record", "0 AS corpus")
    ranked_df = SlicedGroups(["corpus"]).apply(sampled_df, add_rank)
    splitters_df = ranked_df.filter(f"rank > 0 AND rank % {_SAMPLES_PER_BUCKET} = 0")
    return materialize(
        splitters_df.selectExpr(f"rank div {_SAMPLES_PER_BUCKET} AS bucket", "record")
    )


def _partition_into_buckets(
    texts_df: DataFrame, runs: SuffixRuns, bounds: list[bytes], buckets: range
) -> DataFrame:
    return texts_df.mapInArrow(
        lambda batches: _partition_blocks(_records(batches, runs), bounds, buckets),
        _PACKED_RECORDS_SCHEMA,
    )


def _salt_ranges(
    packed_df: DataFrame,
    splitters_df: DataFrame,
    first_task: Column,
    num_salts: int,
    num_tasks: int,
) -> DataFrame:
    """Salt each range across ``num_salts`` tasks, each of which gets the range's splitters (``guide``) first."""
    # The salt depends only on the source partition id, so a retried task sends every record to the same destination.
    salt = spark_partition_id() % num_salts
    all_salts = explode(sequence(lit(0), lit(min(num_salts, num_tasks) - 1)))
    salted_df = union_by_name(
        [packed_df.withColumn("lane", salt), splitters_df.withColumn("lane", all_salts)]
    )
    partitioned_df = salted_df.repartitionById(
        num_tasks, (first_task + col("lane")) % num_tasks
    )
    return partitioned_df.sortWithinPartitions("bucket", isnull("guide"))


def _refine_buckets(salted_df: DataFrame, runs: SuffixRuns, step: int) -> DataFrame:
    def subdivide_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitters_by_range = {}
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["guide"], batch["parcel"])
        )
        for (first_bucket, has_splitters), group in groupby(
            rows, key=lambda row: (row[0], row[1].is_valid)
        ):
            if has_splitters:
                splitters_by_range = {first_bucket: sorted(next(group)[1].as_py())}
            else:
                bounds = [b"", *splitters_by_range.get(first_bucket, [])]
                records = unpack_records((block for *_, block in group), runs)
                yield from _partition_blocks(
                    records,
                    bounds,
                    range(first_bucket, first_bucket + step * len(bounds), step),
                )

    return salted_df.mapInArrow(subdivide_ranges, _PACKED_RECORDS_SCHEMA)


def _partition_blocks(
    blocks: Iterable[np.ndarray], bounds: list[bytes], buckets: range
) -> Iterator[pa.RecordBatch]:
    """Partition records by the buckets' lower ``bounds`` and compress them. An extra bound ends the last bucket."""
    buffered = []
    num_buffered = 0
    bounds_array = np.array(bounds, "S")
    for records in blocks:
        bucket_indices = (
            bounds_array.searchsorted(
                records.view(f"S{records.shape[1]}").ravel(), "right"
            )
            - 1
        )
        in_range = np.flatnonzero(
            (bucket_indices >= 0) & (bucket_indices < len(buckets))
        )
        buffered.append(
            (
                buckets.start + buckets.step * bucket_indices.take(in_range),
                records.take(in_range, axis=0),
            )
        )
        if (num_buffered := num_buffered + len(in_range)) >= _RECORDS_PER_BATCH:
            yield _pack_records(buffered)
            buffered, num_buffered = [], 0
    if num_buffered:
        yield _pack_records(buffered)


def _pack_records(buffered: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    bucket_ids, records = map(np.concatenate, zip(*buffered))
    order = np.argsort(bucket_ids, kind="stable")
    compressor = zstandard.ZstdCompressor(level=1)
    bucket_starts = run_starts(bucket_ids[order])
    compressed_blocks = [
        compressor.compress(records.take(indices, axis=0))
        for indices in np.split(order, bucket_starts[1:])
    ]
    return pa.record_batch(
        {"bucket": bucket_ids[order[bucket_starts]], "parcel": compressed_blocks}
    )
