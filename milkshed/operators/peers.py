"""Peer group statistics, ranks and scores. Values must not be null.

Functions that take ``groups`` can be chained inside a single ``Grouping.apply`` to share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    stddev_samp,
)

from milkshed.functions.measures import modified_zscore, safe_ratio, zscore
from milkshed.operators.groups import Grouping, Groups
from milkshed.operators.joins import materialize_lookup, join_null_safe
from milkshed.sources.folders import materialize

# Accuracy for percentile_approx: the rank error is at most 1/1000 of the group size.
SKETCH_ACCURACY = 1000
# Number of quantiles used to approximate a distribution; 64 gives a resolution of 0.8 percentage points.
PERCENTILE_STEPS = 64


def _moment_aggs(value_col: str) -> dict[str, Column]:
    min_max_aggs = {"_low": F.min(value_col), "_high": F.max(value_col)}
    return {
        "n_peers": count(value_col),
        "mean": avg(value_col),
        "stddev": stddev_samp(value_col),
        **min_max_aggs,
    }


def _zero_spurious_stddev(moments_df: DataFrame) -> DataFrame:
    """Set ``stddev`` to zero for constant groups, where merging partial aggregates can leave floating-point error."""
    return moments_df.withColumn("stddev", expr("stddev * double(_low < _high)")).drop(
        "_low", "_high"
    )


def add_peer_moments(df: DataFrame, groups: Groups, value_col: str) -> DataFrame:
    """Add the group's ``n_peers``, unweighted ``mean`` and sample ``stddev`` (null for a single-row group)."""
    return _zero_spurious_stddev(groups.with_aggregates(df, _moment_aggs(value_col)))


def add_group_median(df: DataFrame, groups: Groups, value_col: str) -> DataFrame:
    """Add the group's exact ``median``."""
    return groups.with_median(df, "median", value_col)


def add_peer_mad(df: DataFrame, groups: Groups, value_col: str) -> DataFrame:
    """Add the group's ``median`` and unscaled median absolute deviation (``mad``)."""
    return groups.with_median(
        add_group_median(df, groups, value_col),
        "mad",
        F.abs(col(value_col) - col("median")),
    )


def peer_percentile(smaller_count_col: str, peer_count_col: str) -> Column:
    """Return the fraction of other peers with a smaller value: below 1 for a tied maximum, 0 for a single-row group."""
    return coalesce(safe_ratio(smaller_count_col, col(peer_count_col) - 1), lit(0.0))


def add_peer_rank(df: DataFrame, groups: Groups, value_col: str) -> DataFrame:
    """Add ``peer_rank`` and ``peer_percentile``. The highest value has rank 1; ties share a rank and leave gaps."""
    counts_df = groups.with_standing(df, value_col, "_smaller", "_greater", "_peers")
    rank_cols = {
        "peer_rank": col("_greater") + 1,
        "peer_percentile": peer_percentile("_smaller", "_peers"),
    }
    return counts_df.withColumns(rank_cols).drop("_peers", "_smaller", "_greater")


def compute_peer_statistics(
    df: DataFrame, grouping: Grouping, value_col: str
) -> DataFrame:
    """Return one row per group with exact ``n_peers``, ``mean``, ``stddev``, ``median`` and ``mad``."""

    def aggregate_stats(subset_df: DataFrame, groups: Groups) -> DataFrame:
        aggs = {
            **_moment_aggs(value_col),
            "median": F.max("median"),
            "mad": F.max("mad"),
        }
        grouped = add_peer_mad(subset_df, groups, value_col).groupBy(*grouping.keys)
        return grouped.agg(*[column.alias(name) for name, column in aggs.items()])

    return _zero_spurious_stddev(
        grouping.apply(df.select(*grouping.keys, value_col), aggregate_stats)
    )


def attach_benchmark(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's statistics in ``stats_df``, dropping unmatched rows."""
    return join_null_safe(df, stats_df, keys)


def score_peers(df: DataFrame, grouping: Grouping, value_col: str) -> DataFrame:
    """Add the group's statistics, ``zscore``, ``modified_zscore``, ``peer_rank`` and ``peer_percentile``."""

    def add_stats_and_rank(subset_df: DataFrame, groups: Groups) -> DataFrame:
        stats_df = add_peer_mad(
            add_peer_moments(subset_df, groups, value_col), groups, value_col
        )
        return add_peer_rank(stats_df, groups, value_col)

    score_cols = {
        "zscore": zscore(value_col, "mean", "stddev"),
        "modified_zscore": modified_zscore(value_col, "median", "mad"),
    }
    return grouping.apply(df, add_stats_and_rank).withColumns(score_cols)


def compute_approx_peer_statistics(
    df: DataFrame, grouping: Grouping, value_col: str
) -> DataFrame:
    """Return one row per group with exact ``n_peers`` and ``mean``, and approximate ``median`` and ``mad``.

    Quantile sketches are fixed-size and mergeable, so large groups are never sorted or shuffled.
    """

    def approx_median(column: Column | str) -> Column:
        return percentile_approx(column, 0.5, SKETCH_ACCURACY)

    def aggregate_stats(subset_df: DataFrame, groups: Groups) -> DataFrame:
        with_median_df = groups.with_aggregates(
            subset_df, {"median": approx_median(value_col)}
        )
        return with_median_df.groupBy(*grouping.keys).agg(
            count(value_col).alias("n_peers"),
            avg(value_col).alias("mean"),
            F.max("median").alias("median"),
            approx_median(F.abs(col(value_col) - col("median"))).alias("mad"),
        )

    return grouping.apply(df.select(*grouping.keys, value_col), aggregate_stats)


def add_approx_peer_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the fraction of the group at or below each value, accurate to one percentage point, without sorting."""
    df = materialize(df)
    probabilities_sql = ", ".join(
        f"{(step + 0.5) / PERCENTILE_STEPS}D" for step in range(PERCENTILE_STEPS)
    )
    quantiles = expr(
        f"percentile_approx(`{value_col}`, array({probabilities_sql}), {SKETCH_ACCURACY}) AS _quantiles"
    )
    # Materialize so that all tasks use the same quantiles and equal values get the same percentile.
    quantiles_df = materialize_lookup(df.groupBy(*keys).agg(quantiles))

    # Binary search for the number of quantiles less than or equal to the value.
    ranked_df = attach_benchmark(df, quantiles_df, keys).withColumn("_reached", lit(0))
    for power in reversed(range(PERCENTILE_STEPS.bit_length())):
        increment_sql = f"IF(get(_quantiles, _reached + {2**power - 1}) <= `{value_col}`, {2**power}, 0)"
        ranked_df = ranked_df.withColumn(
            "_reached", expr(f"_reached + {increment_sql}")
        )
    return ranked_df.withColumn(output_col, col("_reached") / PERCENTILE_STEPS).drop(
        "_quantiles", "_reached"
    )
