"""Partition documents into shards of nearly equal byte size using histogram sort."""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    length,
    lit,
    row_number,
    xxhash64,
)

from milkshed.llm.histogram_sort import RANGE_BYTES, compute_balanced_ranges
from milkshed.llm.tasks import number_duplicate_ids, spare_name, utf8_bytes
from milkshed.sources.folders import overwrite_dir


def shard_documents(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.01,
    seed: int = 0,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Add ``size`` (``text`` bytes plus 1), ``shard`` and ``slot`` (the zero-based position within the shard).

    Rows are ordered by a seeded hash of the text and then by a hash of the id. Shards are contiguous ranges of
    that order, so each is a random sample of the corpus. Shard sizes are within ``tolerance`` of the mean, or
    within the size of the largest row if that is greater. Identical texts are adjacent, and are split across
    shards only when keeping them together would violate that bound.

    The rows are shuffled once. Large shards are split into ranges of about ``range_bytes``, and the histogram
    gives each range's row offset, so slots are consecutive without any task processing a whole shard.

    Null text is treated as empty. Rows with null or duplicate ids are assigned individually, however many there
    are. A very long text is never split. With too few rows, or none, shards are left empty. Other columns are
    preserved, except that existing columns with the three output names are overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    dup_index_col, hash_col, range_col = map(spare_name, ["repeat", "draw", "range"])
    docs = number_duplicate_ids(docs, dup_index_col)
    row_size = length(utf8_bytes()).cast("long") + 1
    text_hash = xxhash64(lit(seed), utf8_bytes())
    id_hash = xxhash64("doc_id", dup_index_col)
    ranges = compute_balanced_ranges(
        docs, text_hash, id_hash, row_size, shards, tolerance, range_bytes
    )
    ranges_per_shard = len(ranges) // shards
    row_offsets = ranges.rows_before
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    keyed_df = docs.withColumns({"size": row_size, hash_col: text_hash})
    ranged_df = keyed_df.withColumn(
        range_col, ranges.locate(docs.sparkSession, col(hash_col), id_hash)
    )
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(hash_col, id_hash)) - 1
    )
    slot = (
        from_json(lit(json.dumps(slot_offsets)), "array<long>")[col(range_col)]
        + index_in_range
    )
    shard_cols = {
        "shard": floor(col(range_col) / ranges_per_shard).cast("int"),
        "slot": slot,
    }
    return (
        ranged_df.repartitionById(len(ranges), range_col)
        .withColumns(shard_cols)
        .drop(dup_index_col, hash_col, range_col)
    )


def write_shards(docs: DataFrame, path: str, shards: int, **options) -> None:
    """Write the output of ``shard_documents`` as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sharded_df = shard_documents(docs, shards, **options).sortWithinPartitions(
        "shard", "slot"
    )
    overwrite_dir(
        docs.sparkSession, path, sharded_df.write.partitionBy("shard").parquet
    )
