"""Sigma clipping: iterative outlier removal, which also catches outliers masked by more extreme ones."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from milkshed.functions.measures import SCORE_TOLERANCE
from milkshed.operators.groups import Grouping
from milkshed.operators.joins import join_null_safe, union_by_name
from milkshed.sources.folders import materialize

_CLIP_RESULT_SCHEMA = "n_peers bigint, n_kept bigint, rounds int, mean double, stddev double, low double, high double"


def sigma_clip(
    df: DataFrame, grouping: Grouping, value_col: str, threshold: float, max_rounds: int
) -> DataFrame:
    """Return each group's ``n_peers``, ``n_kept``, ``rounds``, and clipped ``mean``, ``stddev``, ``low``, ``high``.

    Each round drops all values at least ``threshold`` sample standard deviations from the mean of the
    remaining values. A group stops when a round would drop nothing, or after ``max_rounds``.
    """
    if threshold < 1:
        raise ValueError("a threshold below 1 could drop a whole group")
    threshold -= SCORE_TOLERANCE
    values = df.select(*grouping.keys, col(value_col).alias("_value"))
    result = _clip_within_tasks(
        grouping.ordinary_rows(values), grouping.keys, threshold, max_rounds
    )
    if grouping.oversized is None:
        return result
    return result.unionByName(
        _clip_across_tasks(
            grouping.oversized_rows(values), grouping.keys, threshold, max_rounds
        )
    )


def _clip_within_tasks(
    values: DataFrame, keys: Sequence[str], threshold: float, max_rounds: int
) -> DataFrame:
    """Run all rounds in memory after a single shuffle, for groups known to fit in one task."""

    def clip_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        inliers = np.sort(group["_value"].to_numpy())
        for rounds in range(max_rounds + 1):
            sigma = inliers.std(ddof=1) if inliers[0] < inliers[-1] else 0.0
            is_outlier = np.abs(inliers - inliers.mean()) >= threshold * sigma
            if sigma == 0 or rounds == max_rounds or not is_outlier.any():
                break
            inliers = inliers[~is_outlier]
        stddev = sigma if len(inliers) > 1 else None
        return pd.DataFrame(
            [
                (
                    *key,
                    len(group),
                    len(inliers),
                    rounds,
                    inliers.mean(),
                    stddev,
                    inliers[0],
                    inliers[-1],
                )
            ]
        )

    return values.groupBy(*keys).applyInPandas(
        clip_group, f"{values.select(*keys).schema.toDDL()}, {_CLIP_RESULT_SCHEMA}"
    )


def _clip_across_tasks(
    values: DataFrame, keys: Sequence[str], threshold: float, max_rounds: int
) -> DataFrame:
    """Run one aggregation per round. The inliers always form an interval, so the values are never rewritten."""
    values = materialize(values)
    agg_exprs = [
        "count(*) AS n_kept",
        "avg(_value) AS mean",
        "stddev_samp(_value) AS stddev",
    ]
    agg_exprs = [
        F.expr(expr)
        for expr in (*agg_exprs, "min(_value) AS low", "max(_value) AS high")
    ]
    cutoff = f"{threshold}D * stddev"
    has_outliers = (
        f"coalesce(low < high AND greatest(mean - low, high - mean) >= {cutoff}, false)"
    )

    stats = (
        values.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr("*", "n_kept AS n_peers", "0 AS rounds")
    )
    converged = []
    for round_number in range(1, max_rounds + 1):
        stats = materialize(stats)
        if stats.where(has_outliers).isEmpty():
            break
        converged.append(stats.where(f"NOT {has_outliers}"))
        inliers = join_null_safe(values, stats.where(has_outliers), keys)
        inliers = inliers.where(
            f"_value BETWEEN low AND high AND abs(_value - mean) < {cutoff}"
        )
        stats = (
            inliers.groupBy(*keys, "n_peers")
            .agg(*agg_exprs)
            .withColumn("rounds", lit(round_number))
        )
    return union_by_name([*converged, stats])
