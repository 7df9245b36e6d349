"""Select the latest period in a table or the latest record in each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, xxhash64


def latest_period(
    df: DataFrame, period_col: str, value_col: str | None = None
) -> DataFrame:
    """Return one row with the maximum period. If ``value_col`` is given, ignore rows where it is null."""
    return (df.filter(isnotnull(value_col)) if value_col else df).agg(
        F.max(period_col).alias(period_col)
    )


def latest_period_rows(
    df: DataFrame, period_col: str, value_col: str | None = None
) -> DataFrame:
    """Return all rows in the ``latest_period``, which is computed for the whole table rather than per entity."""
    return df.filter(
        col(period_col) == latest_period(df, period_col, value_col).scalar()
    )


def latest_observation(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return each group's keys and the ``order_by`` columns of its latest record, with nulls sorting first.

    Uses an aggregate instead of a window, so a skewed group is reduced to one row per task before the shuffle.
    ``extra_aggs`` are additional aggregates. Without keys the table is one group. Empty input returns no rows.
    """
    # Spark uses sort-based aggregation for structs. A leading hash avoids comparing long, similar keys in the sort.
    grouped = df.withColumn("_sort_aid", xxhash64(*keys) if keys else lit(0)).groupBy(
        "_sort_aid", *keys
    )
    latest_df = grouped.agg(
        F.max(struct(*order_by)).alias("_newest"), *extra_aggs
    ).drop("_sort_aid")
    return latest_df.selectExpr(
        *[
            "_newest.*" if name == "_newest" else f"`{name}`"
            for name in latest_df.columns
        ]
    )
