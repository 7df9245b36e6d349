"""Histogram sort (Kale and Krishnan, 1993): range partitioning balanced by size in bytes.

A key is two signed 64-bit columns, ``major`` and ``minor``, which are treated as one 128-bit number.
Each pass counts the exact bytes below a set of probe keys, and the next adds probes only where a split
point is still too far from its target. No sampling is used, and only the histogram is collected to the driver.
"""

import math
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit

from milkshed.llm.tasks import broadcast_model
from milkshed.sources.folders import materialize

RANGE_BYTES = 128 << 20
MAX_RANGES = 1 << 17

_MIN_TASK_BYTES = 1 << 20
_PROBES_PER_SPLITTER = 64
_PROBES_PER_PASS = 1 << 19
_SIGN_BIT = 1 << 63


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous key ranges: the lower bound of each range after the first, and the row count preceding each range.

    Trailing empty ranges have no splitter.
    """

    splitters: list[int]
    rows_before: list[int]

    def __len__(self) -> int:
        return len(self.rows_before)

    def locate(self, spark: SparkSession, major: Column, minor: Column) -> Column:
        """Return the index of the range that contains each key."""
        return _range_index(spark, self.splitters, major, minor)


def _pack_key(major: int, minor: int) -> int:
    return (major + _SIGN_BIT) << 64 | (minor + _SIGN_BIT)


def _range_index(
    spark: SparkSession, splitters: list[int], major: Column, minor: Column
) -> Column:
    if not splitters:
        return lit(0)
    get_splitters = broadcast_model(
        spark, np.array([splitter.to_bytes(16) for splitter in splitters], "S16")
    )

    @arrow_udf("int")
    def find_range(majors: pa.Array, minors: pa.Array) -> pa.Array:
        unsigned_keys = np.column_stack([majors.to_numpy(), minors.to_numpy()]).view(
            np.uint64
        ) ^ np.uint64(_SIGN_BIT)
        return pa.array(
            get_splitters().searchsorted(
                unsigned_keys.astype(">u8").view("S16").ravel(), "right"
            ),
            pa.int32(),
        )

    return find_range(major, minor)


def compute_balanced_ranges(
    df: DataFrame,
    major: Column,
    minor: Column,
    size: Column,
    multiple_of: int = 1,
    tolerance: float = 0.01,
    range_bytes: int = RANGE_BYTES,
) -> KeyRanges:
    """Partition the keys into ranges of nearly equal total ``size``. Keys must be non-null and sizes positive.

    The number of ranges is chosen to keep all cores busy and each range within ``range_bytes``, rounded up to a
    multiple of ``multiple_of``. Once it reaches ``MAX_RANGES``, the ranges get larger instead.

    Every range is within ``tolerance`` of the mean size, or within the size of the largest row if that is greater.
    Rows with the same ``major`` share a range unless that would violate this guarantee. Rows with the same full
    key always share a range.
    """
    spark = df.sparkSession
    keys = materialize(
        df.select(
            major.alias("major"), minor.alias("minor"), size.cast("long").alias("size")
        )
    )
    probes, bins = [], _compute_histogram(keys, [])
    if not bins:
        return KeyRanges([], [0] * multiple_of)
    total_size = bins[0].size
    max_row_size = bins[0].largest
    desired_ranges = max(
        total_size / range_bytes,
        min(total_size / _MIN_TASK_BYTES, 2 * spark.sparkContext.defaultParallelism),
    )
    num_ranges = math.ceil(min(desired_ranges, MAX_RANGES) / multiple_of) * multiple_of
    targets = [total_size * split / num_ranges for split in range(1, num_ranges)]
    max_error = tolerance * total_size / num_ranges / 2

    while True:
        cumulative_sizes = [0, *accumulate(bin_stats.size for bin_stats in bins)]
        splits, edges, unresolved = [], set(), Counter()
        for target in targets:
            bin_stats = bins[bin_idx := bisect_right(cumulative_sizes, target) - 1]
            error, split = min(
                (target - cumulative_sizes[bin_idx], bin_idx),
                (cumulative_sizes[bin_idx + 1] - target, bin_idx + 1),
            )
            splits.append(split)
            edges |= {bin_idx, bin_idx + 1} - {len(bins)}
            if error > max_error and (
                bin_stats.low < bin_stats.high
                or bin_stats.low_minor < bin_stats.high_minor
                and error > max_row_size / 2
            ):
                unresolved[bin_idx] += 1
        lower_bounds = [
            probes[bin_stats.bin - 1] if bin_stats.bin else 0 for bin_stats in bins
        ]
        if not unresolved:
            cumulative_rows = [0, *accumulate(bin_stats.rows for bin_stats in bins)]
            splitters = [lower_bounds[split] for split in splits if split < len(bins)]
            return KeyRanges(
                splitters, [0, *[cumulative_rows[split] for split in splits]]
            )
        # Keep both edges of every target's bin, so those bins can only shrink and refinement always terminates.
        probes_per_target = max(
            2, min(_PROBES_PER_SPLITTER, _PROBES_PER_PASS // unresolved.total())
        )
        new_probes = [
            probe
            for bin_idx, num_targets in unresolved.items()
            for probe in _subdivide_bin(bins[bin_idx], num_targets * probes_per_target)
        ]
        probes = sorted({*[lower_bounds[bin_idx] for bin_idx in edges], *new_probes})
        bins = _compute_histogram(keys, probes)


def _compute_histogram(keys: DataFrame, probes: list[int]) -> list[Row]:
    """Return the non-empty bins between the probes, in order, with their totals and min/max keys."""
    binned = keys.withColumn(
        "bin", _range_index(keys.sparkSession, probes, col("major"), col("minor"))
    )
    size_aggs = ["count(*) AS rows", "sum(size) AS size", "max(size) AS largest"]
    bound_aggs = [
        "min(major) AS low",
        "max(major) AS high",
        "min(minor) AS low_minor",
        "max(minor) AS high_minor",
    ]
    return sorted(
        binned.groupBy("bin").agg(*map(expr, size_aggs + bound_aggs)).collect()
    )


def _subdivide_bin(bin_stats: Row, num_probes: int) -> list[int]:
    """Return evenly spaced keys that split a bin by ``major``, or by ``minor`` if it has a single ``major`` value."""

    def evenly_spaced(low: int, high: int) -> set[int]:
        return {
            low + 1 + (high - low) * step // (num_probes + 1)
            for step in range(1, num_probes + 1)
        }

    if bin_stats.low < bin_stats.high:
        return [
            _pack_key(major, -_SIGN_BIT)
            for major in evenly_spaced(bin_stats.low, bin_stats.high)
        ]
    return [
        _pack_key(bin_stats.low, minor)
        for minor in evenly_spaced(bin_stats.low_minor, bin_stats.high_minor)
    ]
