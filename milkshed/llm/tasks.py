"""Spark utilities shared by the corpus operators."""

import pickle
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
)

from milkshed.operators.groups import Grouping, Groups
from milkshed.operators.joins import broadcast_if_small, fits_broadcast, join_null_safe
from milkshed.sources.folders import materialize

Value = TypeVar("Value")

MIN_HOT_KEY_ROWS = 100
MAX_HOT_KEYS = 50_000
# Upper limit on shuffle partitions. Beyond it, a task processes several groups or spills to disk.
MAX_TASKS = 1 << 18


def utf8_bytes(text: str | Column = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def spare_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().hex}"


def broadcast_model(spark: SparkSession, model: Value) -> Callable[[], Value]:
    """Broadcast a model of bounded size and return a getter that deserializes it once per Python worker."""
    broadcast_var = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(model)})

    def get_model() -> Value:
        cache = broadcast_var.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]

    return get_model


def skew_aware_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner-join ``df``, whose join key may be heavily skewed, to a materialized lookup table with one row per key.

    The lookup table's ``count_col`` holds each key's row count in ``df`` and is dropped from the result. The most
    frequent keys, limited to ``hot_keys`` and to what is measured to fit, are broadcast so their rows avoid a
    shuffle. The remaining keys are shuffled, and none is more frequent than a broadcast key. The join is null-safe.
    """
    num_keys, num_hot_keys = lookup_df.agg(
        count("*"), count_if(col(count_col) >= MIN_HOT_KEY_ROWS)
    ).first()
    if not num_hot_keys:
        return join_null_safe(df, lookup_df.drop(count_col), [key])
    num_broadcast = min(num_hot_keys, hot_keys)
    while not fits_broadcast(
        hot_lookup_df := lookup_df.orderBy(desc(count_col), key)
        .limit(num_broadcast)
        .drop(count_col)
    ):
        num_broadcast //= 2
    hot_df = join_null_safe(df, broadcast(hot_lookup_df), [key])
    if num_broadcast == num_keys:
        return hot_df
    cold_df = join_null_safe(
        df, broadcast(hot_lookup_df.select(key)), [key], "left_anti"
    )
    return hot_df.union(join_null_safe(cold_df, lookup_df.drop(count_col), [key]))


def number_duplicate_ids(docs: DataFrame, dup_index_col: str) -> DataFrame:
    """Add ``dup_index_col``, a zero-based index among the rows that share a ``doc_id``, including null.

    The id and this index form a unique composite key, so joins on it are never skewed. Indices are ordered by a
    hash of ``text`` and do not depend on physical row order. If there are no duplicate ids, only the ids are read.
    """
    dup_counts_df = materialize(
        docs.groupBy("doc_id")
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )
    zero_index_df = docs.withColumn(dup_index_col, lit(0).cast("long"))
    if dup_counts_df.isEmpty():
        return zero_index_df

    def add_dup_index(df: DataFrame, id_groups: Groups) -> DataFrame:
        return id_groups.with_totals_before(df, {dup_index_col: lit(1)}, ["draw"])

    dup_id_col = spare_name("id")
    dup_ids_df = broadcast_if_small(
        dup_counts_df.select(col("doc_id").alias(dup_id_col))
    )
    join_condition = expr(f"doc_id <=> {dup_id_col}")
    dup_rows_df = docs.join(dup_ids_df, join_condition, "left_semi").selectExpr(
        "doc_id", "xxhash64(text) AS draw", "struct(*) AS row"
    )
    numbered_df = materialize(
        Grouping.from_counts(dup_counts_df, ["doc_id"]).apply(
            dup_rows_df, add_dup_index
        )
    )
    return zero_index_df.join(dup_ids_df, join_condition, "left_anti").union(
        numbered_df.select("row.*", dup_index_col)
    )


def join_by_row_key(
    docs: DataFrame, dup_index_col: str, right_df: DataFrame, how: str
) -> DataFrame:
    """Join ``right_df``, keyed by ``doc_id`` and ``repeat``, to the output of ``number_duplicate_ids``."""
    key_aliases = {"doc_id": spare_name("id"), "repeat": spare_name("repeat")}
    join_condition = expr(
        f"doc_id <=> {key_aliases['doc_id']} AND {dup_index_col} = {key_aliases['repeat']}"
    )
    return docs.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())
