"""Two-way fixed effects (entity levels and period effects) for an unbalanced panel, fitted by least squares.

Given the period effects, each entity level is a mean, so the levels can be eliminated to leave one normal equation
per period. All work that scales with the entity count runs in Spark; only per-period sums reach the driver.
"""

import json
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    size,
    sort_array,
)

from milkshed.sources.folders import materialize

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many periods, the normal equations are built in one pass as a dense matrix of at most 8 MB.
MAX_DENSE_PERIODS = 1000
# A period has converged when its residual sum is within this fraction of the sum of its absolute values.
CONVERGENCE_TOLERANCE = 1e-13

LinearOperator = Callable[[np.ndarray], np.ndarray]


def fit_entity_effects(
    df: DataFrame,
    entity_col: str,
    period_col: str,
    value_col: str,
    max_dense_periods: int = MAX_DENSE_PERIODS,
) -> DataFrame:
    """Fit ``value = entity level + period effect`` and return each entity's ``n_periods``, raw ``mean`` and ``level``.

    ``period_col`` is an integer index of calendar periods and must be unique per entity. The period effects
    average zero within each connected component of the entity-period graph.
    """
    list_aggs = [
        collect_list(period_col).alias("periods"),
        collect_list(value_col).alias("values"),
    ]
    histories = materialize(
        df.groupBy(entity_col).agg(*list_aggs, avg(value_col).alias("mean"))
    )
    observations = histories.selectExpr(
        "inline(arrays_zip(periods, values)) AS (period, value)", "mean"
    )
    totals = (
        observations.groupBy("period")
        .agg(expr("sum(value - mean)"), expr("sum(abs(value))"))
        .collect()
    )
    calendar, deviations, abs_sums = (
        np.array(sorted(totals), dtype=float).reshape(-1, 3).T
    )

    # Most entities report in the same periods, so there are fewer observation patterns than entities.
    patterns = histories.groupBy(sort_array("periods").alias("periods")).agg(
        count("*").alias("entities")
    )
    build_operator = (
        _build_dense_operator
        if len(calendar) <= max_dense_periods
        else _build_matrix_free_operator
    )
    tolerance = CONVERGENCE_TOLERANCE * abs_sums + np.spacing(abs_sums.max(initial=0.0))
    effects = _conjugate_gradients(
        build_operator(patterns, calendar), deviations, tolerance
    )

    first_period = int(min(calendar, default=0))
    effects_by_period = np.bincount((calendar - first_period).astype(int), effects)
    lookup = from_json(lit(json.dumps(effects_by_period.tolist())), "array<double>")
    effect_sum = aggregate(
        "periods",
        lit(0.0),
        lambda acc, period: acc + lookup[(period - first_period).cast("int")],
    )
    levels = histories.withColumn("level", col("mean") - effect_sum / size("periods"))
    return levels.selectExpr(
        entity_col, "bigint(size(periods)) AS n_periods", "mean", "level"
    )


def _pattern_indices(
    batch: pa.RecordBatch, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch row index and the ``calendar`` index for every period of every pattern in a batch."""
    periods = batch["periods"]
    return pc.list_parent_indices(periods).to_numpy(), calendar.searchsorted(
        periods.flatten().to_numpy()
    )


def _build_dense_operator(patterns: DataFrame, calendar: np.ndarray) -> LinearOperator:
    """Build the normal-equations operator from a dense matrix, accumulated in one pass over the patterns."""

    def compute_partial_matrix(batch: pa.RecordBatch) -> np.ndarray:
        incidence = np.zeros((len(batch), len(calendar)))
        incidence[_pattern_indices(batch, calendar)] = 1.0
        weighted = incidence * batch["entities"].to_numpy()[:, None]
        return np.diag(weighted.sum(axis=0)) - weighted.T @ (
            incidence / incidence.sum(axis=1, keepdims=True)
        )

    return _sum_over_batches(
        patterns, compute_partial_matrix, (len(calendar), len(calendar))
    ).dot


def _build_matrix_free_operator(
    patterns: DataFrame, calendar: np.ndarray
) -> LinearOperator:
    """Build a matrix-free normal-equations operator that scans the patterns once per matrix-vector product."""
    patterns = materialize(patterns)

    def compute_partial_product(
        batch: pa.RecordBatch, vector: np.ndarray
    ) -> np.ndarray:
        row_idx, period_idx = _pattern_indices(batch, calendar)
        means = np.bincount(row_idx, vector[period_idx]) / np.bincount(row_idx)
        return np.bincount(
            period_idx,
            batch["entities"].to_numpy()[row_idx]
            * (vector[period_idx] - means[row_idx]),
            len(vector),
        )

    return lambda vector: _sum_over_batches(
        patterns, lambda batch: compute_partial_product(batch, vector), vector.shape
    )


def _sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum the arrays that ``batch_fn`` returns for each batch, first within each partition and then across them."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape))
        nonzero_idx = np.flatnonzero(total)
        yield pa.record_batch({"entry": nonzero_idx, "amount": total.flat[nonzero_idx]})

    entries = (
        df.mapInArrow(sum_partition, "entry bigint, amount double")
        .groupBy("entry")
        .sum("amount")
    )
    indices, sums = (column.to_numpy() for column in entries.toArrow().columns)
    result = np.zeros(shape)
    result.flat[indices] = sums
    return result


def _conjugate_gradients(
    matvec: LinearOperator, rhs: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs``. Starting from zero yields the minimum-norm solution, which is the centred one."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(100 + 20 * len(rhs)):
        if np.all(np.abs(residual) <= tolerance):
            return solution
        product = matvec(direction)
        residual_norm_sq = residual @ residual
        step = residual_norm_sq / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    raise ArithmeticError("the period effects did not settle")
