"""K-means with deterministic initialization, so the same input always produces the same clusters."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    count,
    expr,
    from_json,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from milkshed.operators.groups import Grouping, Groups
from milkshed.sources.folders import materialize

# Floating-point means vary slightly with summation order; rounding keeps that noise from breaking ties.
_CENTRE_DECIMALS = 6


def k_means(
    points: DataFrame, vector_col: str, dimensions: int, k: int, tolerance: float = 0.01
) -> DataFrame:
    """Add each point's ``cluster`` (0 to k - 1) and its ``distance`` from that cluster's centroid.

    Clusters are initialized as k equal-sized buckets ordered by vector sum, which Lloyd's algorithm can only
    improve on. Iteration stops once at most a ``tolerance`` fraction of the points are closer to another centroid,
    and raises ``ArithmeticError`` if rounding causes a cycle. Each iteration is one aggregation that collects only
    the k centroids to the driver.
    """
    points = materialize(points.withColumn("_all", lit(0)))
    initial_clusters = (
        _assign_initial_clusters(points, vector_col, k)
        .groupBy("cluster")
        .agg(_mean_vector(vector_col, dimensions))
        .collect()
    )
    if not initial_clusters:
        return points.selectExpr("*", "0 AS cluster", "0D AS distance").drop("_all")

    prev_centres = np.array([row.mean for row in sorted(initial_clusters)])
    (centres, _), seen_states = (
        _update_centres(points, vector_col, prev_centres, prev_centres),
        set(),
    )
    while True:
        new_centres, reassigned_fraction = _update_centres(
            points, vector_col, prev_centres, centres
        )
        if reassigned_fraction <= tolerance:
            break
        if (
            state := np.round([prev_centres, centres], _CENTRE_DECIMALS).tobytes()
        ) in seen_states:
            raise ArithmeticError("the clusters do not settle")
        seen_states.add(state)
        prev_centres, centres = centres, new_centres

    # At this point, centres holds the exact means of the clusters assigned by prev_centres.
    distance = sqrt(_squared_distances(vector_col, centres)[col("cluster")])
    return (
        points.withColumn("cluster", _nearest_centre(vector_col, prev_centres))
        .withColumn("distance", distance)
        .drop("_all")
    )


def _update_centres(
    points: DataFrame, vector_col: str, prev_centres: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the cluster means under ``centres`` and the fraction of points reassigned since ``prev_centres``."""
    assigned = points.withColumns(
        {
            "cluster": _nearest_centre(vector_col, centres),
            "_was": _nearest_centre(vector_col, prev_centres),
        }
    )
    counts = map(
        expr, ["count(*) AS members", "count_if(cluster <> _was) AS newcomers"]
    )
    clusters = (
        assigned.groupBy("cluster")
        .agg(_mean_vector(vector_col, centres.shape[1]), *counts)
        .collect()
    )
    new_centres = centres.copy()
    for row in clusters:
        new_centres[row.cluster] = row.mean
    return new_centres, sum(row.newcomers for row in clusters) / sum(
        row.members for row in clusters
    )


def _mean_vector(vector_col: str, dimensions: int) -> Column:
    avg_exprs = ", ".join(f"avg(`{vector_col}`[{axis}])" for axis in range(dimensions))
    return expr(f"array({avg_exprs}) AS mean")


def _assign_initial_clusters(points: DataFrame, vector_col: str, k: int) -> DataFrame:
    order_by = [
        expr(f"aggregate(`{vector_col}`, 0D, (total, entry) -> total + entry)"),
        vector_col,
    ]

    def assign_buckets(df: DataFrame, groups: Groups) -> DataFrame:
        df = groups.with_totals_before(df, {"_lower": lit(1)}, order_by)
        df = groups.with_aggregates(df, {"_points": count("*")})
        return df.withColumn("cluster", expr(f"_lower * {k} div _points"))

    return Grouping.measure(points, ["_all"]).apply(points, assign_buckets)


def _squared_distances(vector_col: str, centres: np.ndarray) -> Column:
    def squared_distance_to(centre: Column) -> Column:
        squared_diffs = zip_with(vector_col, centre, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(
        from_json(lit(json.dumps(centres.tolist())), "array<array<double>>"),
        squared_distance_to,
    )


def _nearest_centre(vector_col: str, centres: np.ndarray) -> Column:
    """Return the index of the nearest centre, breaking ties by lowest index."""
    distances = _squared_distances(vector_col, centres.round(_CENTRE_DECIMALS))
    indexed_distances = transform(
        distances, lambda distance, index: struct(distance, index.alias("index"))
    )
    return array_min(indexed_distances)["index"]
