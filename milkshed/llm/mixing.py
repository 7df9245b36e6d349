"""Mix data sources to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    explode,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    try_element_at,
    when,
    xxhash64,
)

from milkshed.llm.tasks import (
    MAX_TASKS,
    skew_aware_lookup,
    number_duplicate_ids,
    spare_name,
    utf8_bytes,
)
from milkshed.operators.joins import fits_broadcast, join_null_safe
from milkshed.sources.folders import materialize

PARTITION_BYTES = 128 << 20
COPIES_PER_TASK = 1024

_MIN_TASK_BYTES = 1 << 20
_TAIL_DEVIATIONS = 9


def poisson_cdf_table(mean: float) -> tuple[int, np.ndarray]:
    """Return the smallest count with non-negligible probability in double precision, and the CDF from that count on."""
    if mean <= 0:
        return 0, np.ones(1)
    half_width = _TAIL_DEVIATIONS * (math.sqrt(mean) + 1)
    counts = np.arange(
        max(0, math.floor(mean - half_width)), math.ceil(mean + half_width)
    )
    log_masses = np.concatenate([[0.0], np.cumsum(np.log(mean / counts[1:]))])
    cumulative = np.cumsum(np.exp(log_masses - log_masses.max()))
    return int(counts[0]), cumulative / cumulative[-1]


def build_mixing_plan(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return ``n_docs``, ``n_bytes``, the ``target_share`` of total bytes and the sampling ``rate`` per ``source``.

    ``weights`` gives the relative shares. Unlisted sources get zero weight, and the weight of a source with no
    rows is redistributed to the others. By default, a source's weight is its size in bytes raised to ``exponent``,
    which upsamples small sources. The target size is ``epochs`` times the input size. A document's size is its
    text length in bytes plus 1, and null is treated as a separate source.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("weights and epochs must be finite and not negative")
    sizes = docs.groupBy("source").agg(
        count("*").alias("n_docs"), F.sum(length(utf8_bytes()) + 1).alias("n_bytes")
    )
    weighted = materialize(
        sizes.withColumn(
            "weight",
            F.pow("n_bytes", exponent) if weights is None else _source_weight(weights),
        )
    )
    total_bytes, total_weight = weighted.agg(F.sum("n_bytes"), F.sum("weight")).first()
    if total_weight == 0:
        raise ValueError("none of the sources that have rows has any weight")
    share = col("weight") / (total_weight or 1.0)
    rate = share * epochs * (total_bytes or 0) / col("n_bytes")
    return weighted.select(
        "source", "n_docs", "n_bytes", share.alias("target_share"), rate.alias("rate")
    )


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    map_args = [
        lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    mapped_weight = try_element_at(
        create_map(*map_args).cast("map<string, double>"), col("source")
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        coalesce(mapped_weight, lit(0.0))
    )


def _hash_to_uniform(*cols: Column) -> Column:
    """Hash the columns to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Replicate or drop rows so that each ``source`` has its share from ``build_mixing_plan`` in expectation.

    Each row's copy count is sampled from a Poisson distribution whose mean is the source's rate, using a hash of
    the seed and ``doc_id`` as the quantile. Copies are numbered from 0 in ``copy``, and each gets a ``shuffle_key``
    in [0, 1) by which the result is globally sorted. Sampling is independent of partitioning and retries.

    Null ids, texts and sources are treated as ordinary values. Rows with duplicate ids are sampled independently,
    and long texts are never truncated. An empty input returns an empty result. Other columns are preserved, but
    ``copy`` and ``shuffle_key`` are overwritten. If ``annotate`` is false, the output has exactly the input columns.
    """
    plan = build_mixing_plan(docs, weights, exponent, epochs)
    output_bytes, max_rate = plan.agg(
        F.sum(col("n_bytes") * col("rate")), F.max("rate")
    ).first()
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    output_bytes = output_bytes or 1
    target_partitions = max(
        output_bytes / PARTITION_BYTES, min(output_bytes / _MIN_TASK_BYTES, 4 * n_cores)
    )
    n_partitions = min(math.ceil(target_partitions), MAX_TASKS)

    @arrow_udf("struct<least: long, cumulative: array<double>>")
    def build_cdf_tables(rates: pa.Array) -> pa.Array:
        cdf_type = pa.struct(
            [("least", pa.int64()), ("cumulative", pa.list_(pa.float64()))]
        )
        return pa.array(
            [poisson_cdf_table(rate) for rate in rates.to_pylist()], cdf_type
        )

    cdf_col, n_docs_col, duplicate_col, hash_col = map(
        spare_name, ["table", "uses", "repeat", "identity"]
    )
    cdf_tables = materialize(
        plan.select(
            "source",
            col("n_docs").alias(n_docs_col),
            build_cdf_tables("rate").alias(cdf_col),
        )
    )
    hashed = number_duplicate_ids(docs, duplicate_col).withColumn(
        hash_col, xxhash64(lit(seed), "doc_id", duplicate_col)
    )
    if fits_broadcast(cdf_tables):
        joined = join_null_safe(hashed, broadcast(cdf_tables), ["source"])
    else:
        joined = skew_aware_lookup(hashed, cdf_tables, "source", n_docs_col)

    count_col, start_col, copy_col = map(spare_name, ["count", "first", "copy"])
    quantile = _hash_to_uniform(col(hash_col))
    n_copies = col(cdf_col).least + size(
        F.filter(col(cdf_col).cumulative, lambda prob: prob <= quantile)
    )
    chunks = (
        joined.withColumn(count_col, n_copies)
        .filter(col(count_col) > 0)
        .withColumn(
            start_col,
            explode(sequence(lit(0), col(count_col) - 1, lit(COPIES_PER_TASK))),
        )
        .drop(cdf_col, n_docs_col, duplicate_col)
    )
    if (max_rate or 0) > COPIES_PER_TASK:
        # Avoid skew: a tiny source with a large share would otherwise be exploded by the few tasks that read it.
        chunks = chunks.repartition(n_partitions, hash_col, start_col)
    last_copy = least(col(start_col) + COPIES_PER_TASK, col(count_col)) - 1
    copies = chunks.withColumn(copy_col, explode(sequence(start_col, last_copy)))
    keyed = copies.withColumn(
        hash_col, _hash_to_uniform(col(hash_col), col(copy_col))
    ).drop(count_col, start_col)
    # The keys are uniform, so they can be range partitioned without the sampling pass of a global sort.
    mixed = keyed.repartitionById(
        n_partitions, (col(hash_col) * n_partitions).cast("int")
    ).sortWithinPartitions(hash_col)
    annotations = (
        {"copy": col(copy_col), "shuffle_key": col(hash_col)} if annotate else {}
    )
    return mixed.withColumns(annotations).drop(hash_col, copy_col)
