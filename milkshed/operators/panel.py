"""Build and reshape panel data: multiple series aligned by entity and period."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    expr,
    lit,
    rank,
    row_number,
    struct,
    when,
)

from milkshed.functions.measures import safe_ratio
from milkshed.operators.groups import (
    Grouping,
    Groups,
    SlicedGroups,
    rows_per_slice,
    repartition_by_keys,
)
from milkshed.operators.joins import union_by_name, tiled_left_join


def build_key_spine(dfs: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns`` across all inputs. Missing periods are not gap-filled."""
    return union_by_name(df.select(*columns) for df in dfs).distinct()


def find_skewed_keys(dfs: Sequence[DataFrame], keys: Sequence[str]) -> Grouping:
    """Find keys for which left-joining the other DataFrames to the first would exceed the per-task row limit."""
    tagged_df = union_by_name(
        df.select(*keys, lit(axis).alias("_axis")) for axis, df in enumerate(dfs)
    )
    count_exprs = ["double(count_if(_axis = 0))"]
    count_exprs += [
        f"greatest(count_if(_axis = {axis}), 1)" for axis in range(1, len(dfs))
    ]
    return Grouping.from_counts(
        tagged_df.groupBy(*keys).agg(expr(f"{' * '.join(count_exprs)} AS row_count")),
        keys,
    )


def align_series(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    attributes: Sequence[str],
    sized: Grouping | Groups | None = None,
) -> DataFrame:
    """Align series by left-joining each DataFrame to the spine of all their keys and attributes.

    Each input must have non-null ``keys``, the ``attributes`` and its own measure columns. Missing series
    produce nulls. Duplicate keys and conflicting attributes fan out rows, so key checks can detect them.
    ``sized`` optionally supplies groups already classified by output size, keyed on a subset of ``keys``.
    """
    measure_cols = [
        [name for name in df.columns if name not in (*keys, *attributes, "_serial")]
        for df in dfs
    ]

    def align(group_dfs: Sequence[DataFrame], groups: Groups) -> DataFrame:
        if not isinstance(groups, SlicedGroups):
            return _align_unskewed_keys(
                group_dfs, keys, attributes, measure_cols, groups
            )
        spine_df = build_key_spine(group_dfs, [*keys, *attributes])
        return _tiled_join_skewed_keys(
            spine_df, [df.drop(*attributes) for df in group_dfs], keys, groups
        )

    sized = sized or find_skewed_keys(
        [build_key_spine(dfs, [*keys, *attributes]), *dfs], keys
    )
    return sized.apply_jointly(dfs, align)


def _tiled_join_skewed_keys(
    base_df: DataFrame,
    others: Sequence[DataFrame],
    keys: Sequence[str],
    groups: SlicedGroups,
) -> DataFrame:
    return tiled_left_join(
        base_df,
        others,
        keys,
        rows_per_slice(base_df.sparkSession),
        groups.tasks(base_df.sparkSession),
    )


def _align_unskewed_keys(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    attributes: Sequence[str],
    measure_cols: Sequence[Sequence[str]],
    groups: Groups,
) -> DataFrame:
    """Implement ``align_series`` for keys known to have few rows, using one shuffle and no join."""
    struct_cols = [f"_series{index}" for index in range(len(dfs))]
    unioned_df = union_by_name(
        df.withColumn(col, struct(*fields)).drop(*fields)
        for df, col, fields in zip(dfs, struct_cols, measure_cols)
    )
    ordered_window = Window.partitionBy(*keys).orderBy(*attributes or keys)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    collected_cols = {
        col: collect_list(col).over(unbounded_window) for col in struct_cols
    }
    # The first row of each distinct attribute combination serves as the spine row.
    is_spine_row = row_number().over(ordered_window) == rank().over(ordered_window)

    partitioned_df = repartition_by_keys(unioned_df, groups.keys, groups.expected_rows)
    aligned_df = partitioned_df.withColumns(
        {**collected_cols, "_on_spine": is_spine_row}
    ).filter("_on_spine")
    for col in struct_cols:
        aligned_df = aligned_df.selectExpr("*", f"inline_outer({col})")
    return aligned_df.drop("_on_spine", *struct_cols)


def enrich_ratio(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    numerator: str,
    denominator: str,
    name: str,
) -> DataFrame:
    """Left-join ``numerator`` from ``right`` onto ``left``, and add its ratio to ``denominator`` as ``name``."""

    def left_join(sides: Sequence[DataFrame], groups: Groups) -> DataFrame:
        if isinstance(groups, SlicedGroups):
            return _tiled_join_skewed_keys(sides[0], sides[1:], keys, groups)
        return sides[0].join(sides[1], list(keys), "left")

    dfs = [left, right.select(*keys, numerator)]
    joined_df = find_skewed_keys(dfs, keys).apply_jointly(dfs, left_join)
    return joined_df.select(
        *left.columns, numerator, safe_ratio(numerator, denominator).alias(name)
    )


def period_completeness_aggs(
    count_col: str, complete_col: str, expected_count: int = 12
) -> list[Column]:
    """Return aggregates for a group's row count, including null values, and whether it equals ``expected_count``."""
    return [
        count("*").alias(count_col),
        (count("*") == expected_count).alias(complete_col),
    ]


def rollup_period(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str],
    means: Mapping[str, str],
    others: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate to a coarser period grain. ``sums`` (flows) and ``means`` (stocks) map output to input columns."""
    return df.groupBy(*keys).agg(
        *[F.sum(column).alias(name) for name, column in sums.items()],
        *[avg(column).alias(name) for name, column in means.items()],
        *others,
    )


def pack_months(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Aggregate by ``keys`` (which include the year) and ``month_num``, packing each year's months into one row.

    Each named SQL aggregate becomes a 12-element array, and ``reported`` is a bitmask of the months that have
    rows. If the input is clustered by entity and year, this shuffles one twelfth as many rows.
    """

    def monthly_array_sql(name: str) -> str:
        month_exprs = (
            f"{aggregates[name]} FILTER (WHERE month_num = {month})"
            for month in range(1, 13)
        )
        return f"array({', '.join(month_exprs)}) AS {name}"

    agg_exprs = [
        "bit_or(shiftleft(1, month_num)) AS reported",
        *map(monthly_array_sql, aggregates),
    ]
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def unpack_months(packed_df: DataFrame, array_cols: Collection[str]) -> DataFrame:
    """Explode ``pack_months`` output to one row per reported month, with its ``month_num`` and array elements."""
    select_exprs = [
        f"{name}[month_num - 1] AS {name}" if name in array_cols else name
        for name in packed_df.columns
    ]
    monthly_df = packed_df.selectExpr(
        "*", "explode(sequence(1, 12)) AS month_num"
    ).filter("getbit(reported, month_num) = 1")
    return monthly_df.selectExpr(*select_exprs, "month_num").drop("reported")


def get_distinct_entities(df: DataFrame, entity_col: str) -> DataFrame:
    """Return the distinct entity codes in sorted order."""
    return df.select(entity_col).distinct().orderBy(entity_col)


def pivot_series(
    df: DataFrame,
    period_col: str,
    entity_col: str,
    value_col: str,
    entities: Mapping[str, str],
) -> DataFrame:
    """Pivot long to wide, sorted by period and taking the max value. ``entities`` maps column names to entity codes."""
    entity = F.col(entity_col)
    value = F.col(value_col)
    pivot_cols = [
        F.max(when(entity == code, value)).alias(name)
        for name, code in entities.items()
    ]
    return (
        df.filter(entity.isin(*entities.values()))
        .groupBy(period_col)
        .agg(*pivot_cols)
        .orderBy(period_col)
    )
