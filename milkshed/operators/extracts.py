"""Filtering, schema normalization and profiling of series in wide source extracts."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, size, sort_array

from milkshed.operators.joins import join_null_safe, union_by_name


def normalize_columns(
    df: DataFrame, columns: Sequence[str], aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Select ``columns``, resolving each to its first alias present in ``df``, or to an empty string if none is."""
    source_columns = df.columns

    def resolve_column(column: str) -> str:
        return next(
            (
                f"`{name}`"
                for name in aliases.get(column, [column])
                if name in source_columns
            ),
            "''",
        )

    return df.selectExpr(
        *[f"{resolve_column(column)} AS `{column}`" for column in columns]
    )


def union_extracts(
    extracts: Sequence[DataFrame],
    columns: Sequence[str],
    aliases: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Normalize extracts with different schemas to the same columns and union them, keeping duplicates."""
    return union_by_name(
        normalize_columns(extract, columns, aliases) for extract in extracts
    )


def has_descriptors(descriptors: Mapping[str, str | None]) -> Column:
    """Return a predicate matching rows with all the given descriptor values. Descriptors set to None are ignored."""
    return reduce(
        and_,
        [
            col(name) == value
            for name, value in descriptors.items()
            if value is not None
        ],
        lit(True),
    )


def select_series(
    df: DataFrame,
    descriptors: Mapping[str, str | None],
    min_year: int,
    levels: Sequence[str],
) -> DataFrame:
    """Filter by descriptors, minimum year and aggregation level. All predicates are pushed down to the scan."""
    return df.filter(
        has_descriptors(descriptors)
        & (col("year") >= min_year)
        & col("agg_level_desc").isin(*levels)
    )


def profile_extract(
    df: DataFrame, key: str, states: DataFrame, list_columns: Mapping[str, str]
) -> DataFrame:
    """Return each key's row count, year coverage, state count and sorted lists of distinct values.

    ``states`` holds each key's distinct states. These grow with the data, so they are counted, not collected.
    ``list_columns`` maps output names to low-cardinality columns, such as periods and units.
    """
    partial_counts = df.groupBy(key, "year", *list_columns.values()).agg(
        count("*").alias("row_count")
    )
    profile = partial_counts.groupBy(key).agg(
        F.sum("row_count").alias("row_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        size(collect_set("year")).cast("bigint").alias("year_count"),
        *[
            sort_array(collect_set(column)).alias(name)
            for name, column in list_columns.items()
        ],
    )
    state_counts = states.groupBy(key).agg(count("*").alias("state_count"))
    columns = [
        key,
        "row_count",
        "first_year",
        "last_year",
        "year_count",
        "state_count",
        *list_columns,
    ]
    return join_null_safe(profile, state_counts, [key]).select(*columns)
