"""Join utilities for nullable and skewed keys."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from milkshed.session import run_concurrently, get_shuffle_partitions
from milkshed.sources.folders import materialize

MAX_BROADCAST_BYTES = 16 * 2**20
# These settings give the Bloom filter a false positive rate of about 0.5%.
KEYS_PER_WORD, BITS_PER_KEY = 4, 4


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal, as ``groupBy`` does."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Run a job to check whether the estimated in-memory size of ``rows`` is at most ``MAX_BROADCAST_BYTES``."""
    row_size_sql = " + ".join(["8L", *map(_field_size_sql, rows.schema)])
    return (
        rows.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8 + coalesce(octet_length(`{field.name}`), 0)"
    return (
        "8"
        if isinstance(field.dataType, AtomicType)
        else f"8 + coalesce(octet_length(string(`{field.name}`)), 0)"
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to the smaller side of a join if it fits the size limit. It must be materialized.

    Broadcasting avoids shuffling the other side, however skewed it is. Above the limit both sides are
    shuffled, and adaptive query execution splits the other side's skewed partitions.
    """
    return broadcast(rows) if fits_broadcast(rows) else rows


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table so it is computed only once, then apply ``broadcast_if_small``."""
    return broadcast_if_small(materialize(rows))


@dataclass(frozen=True)
class KeySet:
    """A set of keys for semi- or anti-joining a much larger table without shuffling all of it.

    If the keys are too large to broadcast, ``sieve`` holds a Bloom filter of ``words`` 64-bit words, which is
    broadcast instead. Only rows that pass the filter go on to the exact join. Null keys compare as equal.
    """

    keys: DataFrame
    sieve: DataFrame | None = None
    words: int = 0

    @classmethod
    def measure(cls, keys: DataFrame) -> "KeySet":
        """Broadcast ``keys`` if they fit, and otherwise build a Bloom filter. ``keys`` must be materialized."""
        if fits_broadcast(keys):
            return cls(broadcast(keys))
        # Each word takes 16 bytes including its index. Once the size is capped, the false positive rate rises.
        num_words = min(keys.count() // KEYS_PER_WORD, MAX_BROADCAST_BYTES // 16) or 1
        word_index, bitmask = _bloom_filter_position(keys.columns, num_words)
        bloom_filter_df = materialize(
            keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
        )
        return cls(keys, broadcast(bloom_filter_df), num_words)

    def listed_rows(self, rows: DataFrame) -> DataFrame:
        candidates_df = self._sift(rows, suspect=True) if self._can_sift(rows) else rows
        return join_null_safe(candidates_df, self.keys, self.keys.columns, "left_semi")

    def other_rows(self, rows: DataFrame) -> list[DataFrame]:
        """Return rows whose key is not in the set, with any Bloom filter false positives in a second DataFrame."""
        if not self._can_sift(rows):
            return [join_null_safe(rows, self.keys, self.keys.columns, "left_anti")]
        false_positives_df = join_null_safe(
            self._sift(rows, suspect=True), self.keys, self.keys.columns, "left_anti"
        )
        return [self._sift(rows, suspect=False), false_positives_df]

    def _can_sift(self, rows: DataFrame) -> bool:
        # Key types must match, because equal values of different types hash differently.
        return self.sieve is not None and set(self.keys.dtypes) <= set(rows.dtypes)

    def _sift(self, rows: DataFrame, suspect: bool) -> DataFrame:
        word_index, bitmask = _bloom_filter_position(self.keys.columns, self.words)
        might_contain = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        probed_df = rows.join(self.sieve, word_index == col("_word"), "left")
        return probed_df.filter(might_contain if suspect else ~might_contain).drop(
            "_word", "_bits"
        )


def _bloom_filter_position(
    keys: Sequence[str], num_words: int
) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a key."""
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    bit_exprs = [
        f"shiftleft(1L, int(shiftright({hash_sql}, {58 - 6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    ]
    return expr(f"pmod({hash_sql}, {num_words})"), expr(" | ".join(bit_exprs))


def salted_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Inner-join with salting, splitting each hot key's output into buckets of about ``rows_per_salt`` rows.

    For a hot key, ``rows`` is salted by a hash of all its columns and ``others`` is replicated for every salt.
    """
    sides = {"_rows": rows, "_others": others}
    counts = [
        side.groupBy(*keys).agg(count("*").alias(name)) for name, side in sides.items()
    ]
    num_salts = expr(f"least(ceil(_rows / {rows_per_salt} * _others), _rows) AS _salts")
    hot_keys = materialize_lookup(
        counts[0]
        .join(counts[1], list(keys))
        .select(*keys, num_salts)
        .filter("_salts > 1")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = (
            df.join(hot_keys, list(keys), "left")
            .fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_salts")
        )
        return salted_df.repartition(
            get_shuffle_partitions(rows.sparkSession), *keys, "_salt"
        ).hint("merge")

    hashed_salt = pmod(xxhash64(*rows.columns), "_salts")
    all_salts = expr("explode(sequence(0L, _salts - 1))")
    return (
        add_salt(rows, hashed_salt)
        .join(add_salt(others, all_salts), [*keys, "_salt"])
        .drop("_salt")
    )


def with_serial(rows: DataFrame) -> DataFrame:
    """Add ``_serial``, a row ID unique even across exact duplicates, materialized to be stable across retries."""
    if "_serial" in rows.columns:
        return rows
    return materialize(rows.withColumn("_serial", monotonically_increasing_id()))


def tiled_left_join(
    base_df: DataFrame,
    others: Sequence[DataFrame],
    keys: Sequence[str],
    tile_rows: int,
    num_tasks: int | None = None,
) -> DataFrame:
    """Left-join each of ``others`` to ``base_df``, distributing each key's output across many tasks.

    A key with n1, n2, ... rows in the inputs produces n1 * n2 * ... rows, all in one task with a plain join.
    This hypercube join hashes each input's rows into splits, and each task combines one split per input
    into a tile of about ``tile_rows`` rows (Afrati and Ullman, 2010). Null keys never match.
    """
    spark = base_df.sparkSession
    dfs = run_concurrently(spark, with_serial, [base_df, *others])
    axes = range(len(dfs))
    grid_df = materialize_lookup(
        _count_splits_per_key(dfs, keys, tile_rows).withColumn(
            "_key", monotonically_increasing_id()
        )
    )
    tile_keys = ["_key", *[f"_strip{axis}" for axis in axes]]

    def assign_tiles(input_axis: int) -> DataFrame:
        # Add a row of nulls for each key missing from this input, so the inner joins below act as left joins.
        has_key = col(f"_rows{input_axis}") > 0
        df = union_by_name(
            [
                join_null_safe(dfs[input_axis], grid_df.filter(has_key), keys),
                grid_df.filter(~has_key),
            ]
        )
        for axis in axes:
            hashed_split_sql = f"pmod(xxhash64(_serial), _strips{axis})"
            all_splits_sql = f"explode(sequence(0L, _strips{axis} - 1))"
            df = df.withColumn(
                f"_strip{axis}",
                expr(hashed_split_sql if axis == input_axis else all_splits_sql),
            )
        payload_cols = (
            base_df.columns
            if input_axis == 0
            else dfs[input_axis].drop(*keys, "_serial").columns
        )
        # Spark's size estimates ignore both the replication here and the join fan-out, so prevent it from
        # broadcasting these rows or coalescing their partitions.
        return (
            df.select(*tile_keys, *payload_cols)
            .repartition(num_tasks or get_shuffle_partitions(spark), *tile_keys)
            .hint("merge")
        )

    return reduce(
        lambda left, right: left.join(right, tile_keys), map(assign_tiles, axes)
    ).drop(*tile_keys)


def _count_splits_per_key(
    dfs: Sequence[DataFrame], keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Return every input's row count and number of splits for each key in the first DataFrame."""
    axes = range(len(dfs))
    joinable_dfs = [dfs[0], *[df.dropna(subset=list(keys)) for df in dfs[1:]]]
    counts_df = (
        union_by_name(
            df.select(*keys, lit(axis).alias("_axis"))
            for axis, df in enumerate(joinable_dfs)
        )
        .groupBy(*keys)
        .agg(*[expr(f"count_if(_axis = {axis}) AS _rows{axis}") for axis in axes])
        .filter("_rows0 > 0")
    )
    # Dividing each input into row_count ** exponent splits gives tiles of result_rows ** (1 - exponent) rows.
    row_counts = [greatest(f"_rows{axis}", lit(1)) for axis in axes]
    log_result_rows = greatest(sum(map(log, row_counts)), log(lit(tile_rows + 1)))
    exponent = 1 - log(lit(tile_rows + 1)) / log_result_rows
    return counts_df.withColumns(
        {f"_strips{axis}": ceil(F.pow(row_counts[axis], exponent)) for axis in axes}
    )
