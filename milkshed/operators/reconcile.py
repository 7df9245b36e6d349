"""Reconcile component sums against separately published totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milkshed.functions import ColumnOrName, as_column
from milkshed.functions.measures import safe_ratio
from milkshed.operators.filters import filter_scope
from milkshed.operators.joins import join_null_safe

# The published components omit small producers, so they should cover most of the total but never exceed it.
COVERAGE_BAND = (0.90, 1.00)


def sum_components(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Sum ``value_col`` per key, excluding total rows. Keys with no component values are omitted."""
    return (
        filter_scope(df, "parts", value_col)
        .groupBy(*keys)
        .agg(F.sum(value_col).alias(output_col))
    )


def coverage_ratio(
    sums_df: DataFrame,
    totals_df: DataFrame,
    keys: Sequence[str],
    sum_col: str,
    total_col: str,
) -> DataFrame:
    """Join component sums to totals on ``keys`` and add ``coverage_ratio``, which is null for a zero total."""
    return join_null_safe(sums_df, totals_df, keys).withColumn(
        "coverage_ratio", safe_ratio(sum_col, total_col)
    )


def in_coverage_band(
    ratio: ColumnOrName, band: tuple[float, float] = COVERAGE_BAND
) -> Column:
    """Return whether the ratio is within ``band`` (inclusive), or null if the ratio is null."""
    return as_column(ratio).between(*band)
