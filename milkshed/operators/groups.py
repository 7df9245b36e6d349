"""Exact order-dependent operations (ranks, medians, lags, running totals) that tolerate data skew.

A window function processes each group in a single task. That is fastest for small groups but does not
scale to a group holding a third of the table, so group sizes are counted first (``Grouping.measure``).
Groups within the limit use plain windows (``WholeGroups``); oversized groups are range-partitioned into
slices (``SlicedGroups``). Both strategies share an interface and produce the same results, so a
computation is written once, as a function of ``(df, groups)``, and passed to ``Grouping.apply``.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    median,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from milkshed.functions import ColumnOrName, as_column
from milkshed.operators.joins import (
    materialize_lookup,
    broadcast_if_small,
    join_null_safe,
    with_serial,
)
from milkshed.session import run_concurrently, get_shuffle_partitions
from milkshed.sources.folders import materialize

MAX_GROUP_ROWS_SETTING = "spark.milkshed.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
# Slices of an oversized group are hash-partitioned, which only balances well with several slices per task.
SLICES_PER_TASK = 8
# The task count scales with group size, subject to a minimum number of rows per task and an overall cap.
MIN_TASK_ROWS, MAX_TASKS = 5_000, 50_000
# Target task size for non-skewed groups, as a multiple of the per-group row limit.
GROUPS_PER_TASK = 5
# Keys that exceed this fraction of all rows are pre-aggregated before the shuffle.
FREQUENT_KEY_SHARE = 0.001

Amounts = Mapping[str, ColumnOrName]
Order = Sequence[ColumnOrName]
WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def rows_per_slice(spark: SparkSession) -> int:
    """Return the target slice size for splitting an oversized group."""
    return max(max_group_rows(spark) // SLICES_PER_TASK, 2)


def rows_per_task(spark: SparkSession) -> int:
    """Return the target average row count for a task that processes many groups."""
    return max(GROUPS_PER_TASK * max_group_rows(spark), MIN_TASK_ROWS)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], expected_rows: float
) -> DataFrame:
    """Hash-partition by ``keys``, deriving the partition count from ``expected_rows``.

    By default Spark sizes partitions by compressed bytes and caps their number at the session's shuffle
    partition count, so tasks would grow with the table.
    """
    spark = df.sparkSession
    required_tasks = math.ceil(expected_rows / rows_per_task(spark))
    if required_tasks <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, min(required_tasks, MAX_TASKS)),
        *keys,
    )


def aggregate_small_groups(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which must group by ``keys``, to a table with nearly as many keys as rows.

    Map-side aggregation would only make each task buffer its entire input, so rows are repartitioned first.
    Hot keys are the exception: they do benefit from map-side aggregation and would otherwise skew one task.
    """
    row_count = df.count()
    if row_count <= rows_per_task(df.sparkSession):
        return aggregate(df)
    key_hash = xxhash64(*keys)
    freq_items_df = df.select(key_hash.alias("digest")).freqItems(
        ["digest"], FREQUENT_KEY_SHARE
    )
    hot_keys_df = materialize_lookup(
        freq_items_df.select(explode("digest_freqItems").alias("_digest"))
    )
    cold_df, hot_df = (
        df.join(hot_keys_df, key_hash == col("_digest"), how)
        for how in ("left_anti", "left_semi")
    )
    return aggregate(repartition_by_keys(cold_df, keys, row_count)).unionByName(
        aggregate(hot_df)
    )


@dataclass(frozen=True)
class Groups(ABC):
    """Interface for window-style operations that add columns computed over the rows sharing the same ``keys``.

    ``expected_rows`` is an optional total row count across all groups, used to choose the number of tasks.
    """

    keys: Sequence[str]
    expected_rows: float = 0

    def apply(
        self, df: DataFrame, compute: Callable[[DataFrame, "Groups"], DataFrame]
    ) -> DataFrame:
        """Run ``compute`` as in ``Grouping.apply``, using this strategy for every group."""
        return self.apply_jointly([df], lambda dfs, groups: compute(*dfs, groups))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to bound task size, unless the strategy's operations already do so."""
        return df

    @abstractmethod
    def apply_jointly(
        self, dfs: Sequence[DataFrame], compute: "JointComputation"
    ) -> DataFrame:
        """Run ``compute`` as in ``Grouping.apply_jointly``, using this strategy for every group."""

    @abstractmethod
    def with_aggregates(
        self, df: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add group aggregates. Each must be a single aggregate function with fixed-size state, like sum or max."""

    @abstractmethod
    def with_median(
        self, df: DataFrame, output_col: str, value: ColumnOrName
    ) -> DataFrame:
        """Add the group's exact median, averaging the two middle values when the count is even."""

    @abstractmethod
    def with_standing(
        self,
        df: DataFrame,
        value_col: str,
        lower_col: str,
        higher_col: str,
        size_col: str,
    ) -> DataFrame:
        """Add the group size and the counts of rows with lower and higher values. Values must be non-null."""

    @abstractmethod
    def with_totals_before(
        self, df: DataFrame, amounts: Amounts, order_by: Order
    ) -> DataFrame:
        """Add each amount's running total over the group's preceding rows, or 0 for the first row."""

    @abstractmethod
    def with_history(
        self,
        df: DataFrame,
        order_by: Order,
        lookback: int,
        build_columns: WindowColumns,
    ) -> DataFrame:
        """Add window columns that look back only to the ``lookback`` preceding rows and the group's first row."""


JointComputation = Callable[[Sequence[DataFrame], Groups], DataFrame]


class WholeGroups(Groups):
    """Window-based strategy for groups known to fit in one task. Consecutive operations share one shuffle."""

    def apply_jointly(self, dfs, compute):
        return compute(dfs, self)

    def arrange(self, df):
        fits_one_task = self.expected_rows <= rows_per_task(df.sparkSession)
        return (
            df
            if fits_one_task
            else repartition_by_keys(df, self.keys, self.expected_rows)
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    def with_aggregates(self, df, aggregates):
        window = self._window()
        return df.withColumns(
            {name: column.over(window) for name, column in aggregates.items()}
        )

    def with_median(self, df, output_col, value):
        return self.with_aggregates(df, {output_col: median(value)})

    def with_standing(self, df, value_col, lower_col, higher_col, size_col):
        sort_orders = {lower_col: asc(value_col), higher_col: desc(value_col)}
        ranks = {
            name: F.rank().over(self._window().orderBy(order))
            for name, order in sort_orders.items()
        }
        ranked_df = df.withColumns(
            {name: (rank - 1).cast("bigint") for name, rank in ranks.items()}
        )
        return self.with_aggregates(ranked_df, {size_col: count("*")})

    def with_totals_before(self, df, amounts, order_by):
        return df.withColumns(
            _exclusive_prefix_sums(amounts, self._window().orderBy(*order_by))
        )

    def with_history(self, df, order_by, lookback, build_columns):
        return df.withColumns(build_columns(self._window().orderBy(*order_by)))


class SlicedGroups(Groups):
    """Strategy for groups of any size. Each task processes only a slice of a group, even if all its rows are equal."""

    def tasks(self, spark: SparkSession) -> int:
        """Return a task count that averages half the row limit per task, leaving headroom for uneven partitions."""
        required_tasks = math.ceil(
            self.expected_rows / max(max_group_rows(spark) / 2, MIN_TASK_ROWS)
        )
        return max(get_shuffle_partitions(spark), min(required_tasks, MAX_TASKS))

    def apply_jointly(self, dfs, compute):
        # The operations below scan their input several times, so materialize the filtered rows once.
        return compute(
            run_concurrently(dfs[0].sparkSession, with_serial, dfs), self
        ).drop("_serial")

    def with_aggregates(self, df, aggregates):
        agg_df = df.groupBy(*self.keys).agg(
            *[column.alias(name) for name, column in aggregates.items()]
        )
        return join_null_safe(df, materialize_lookup(agg_df), self.keys)

    def with_median(self, df, output_col, value):
        middle_df = self._distribution(df, value).filter(
            "_size BETWEEN 2 * _smaller AND 2 * (_smaller + _equal)"
        )
        medians_df = middle_df.groupBy(*self.keys).agg(
            (F.min("_value") / 2 + F.max("_value") / 2).alias(output_col)
        )
        return join_null_safe(df, materialize_lookup(medians_df), self.keys, "left")

    def with_standing(self, df, value_col, lower_col, higher_col, size_col):
        ranks = self._distribution(df, value_col).withColumn(
            higher_col, expr("_size - _smaller - _equal")
        )
        ranks = ranks.drop("_equal").withColumnsRenamed(
            {"_value": value_col, "_smaller": lower_col, "_size": size_col}
        )
        ranked_df = join_null_safe(
            df, materialize_lookup(ranks), [*self.keys, value_col]
        )
        return ranked_df.select(*df.columns, lower_col, higher_col, size_col)

    def with_totals_before(self, df, amounts, order_by):
        return self._accumulate(
            with_serial(df), amounts, [*order_by, "_serial"]
        ).select(*df.columns, *amounts)

    def with_history(self, df, order_by, lookback, build_columns):
        indexed_df = self._accumulate(
            with_serial(df), {"_place": lit(1)}, [*order_by, "_serial"]
        )
        # Split each group into slices. Each also gets the previous slice's last rows and the group's first row.
        slice_size = max(rows_per_slice(df.sparkSession), lookback + 1)
        slice_ids_sql = f"""CASE
            WHEN _place = 0 THEN sequence(0L, (_place_total - 1) div {slice_size})
            WHEN _place % {slice_size} >= {slice_size - lookback} THEN array(_place div {slice_size}, _place div {slice_size} + 1)
            ELSE array(_place div {slice_size}) END"""
        num_tasks = self.tasks(df.sparkSession)
        task_id = pmod(F.hash(*self.keys) + col("_piece"), lit(num_tasks)).cast("int")
        sliced_df = indexed_df.withColumn(
            "_piece", explode(expr(slice_ids_sql))
        ).withColumn("_task", task_id)
        window_cols = build_columns(
            Window.partitionBy("_task", *self.keys, "_piece").orderBy("_place")
        )
        windowed_df = sliced_df.repartitionById(num_tasks, "_task").withColumns(
            window_cols
        )
        return windowed_df.filter(f"_piece = _place div {slice_size}").select(
            *df.columns, *window_cols
        )

    def _distribution(self, df: DataFrame, value: ColumnOrName) -> DataFrame:
        """Return one row per group and distinct ``_value``, with ``_equal``, ``_smaller`` and ``_size`` counts."""
        values = df.select(*self.keys, as_column(value).alias("_value")).filter(
            "_value IS NOT NULL"
        )
        counts = values.groupBy(*self.keys, "_value").agg(count("*").alias("_equal"))
        return self._accumulate(
            counts, {"_smaller": "_equal"}, ["_value"]
        ).withColumnRenamed("_smaller_total", "_size")

    def _accumulate(
        self, df: DataFrame, amounts: Amounts, order_by: Order
    ) -> DataFrame:
        """Add each amount's exclusive prefix sum within its group, and the group total as ``<name>_total``.

        Rows are range-partitioned into slices. A row's prefix sum is its sum within the slice plus the
        subtotals of all preceding slices.
        """
        num_slices = self.tasks(df.sparkSession)
        # Range boundaries are sampled, so materialize the slices before anything depends on them.
        partitioned_df = df.repartitionByRange(num_slices, *self.keys, *order_by)
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
        slice_keys = [*self.keys, "_slice"]

        group_window = Window.partitionBy(*self.keys)
        subtotals = sliced_df.groupBy(*slice_keys).agg(
            *[F.sum(amount).alias(name) for name, amount in amounts.items()]
        )
        offsets = _exclusive_prefix_sums(
            {f"{name}_offset": name for name in amounts}, group_window.orderBy("_slice")
        )
        totals = {f"{name}_total": F.sum(name).over(group_window) for name in amounts}
        offsets_df = materialize_lookup(
            subtotals.withColumns(offsets | totals).drop(*amounts)
        )

        # Give each slice its own partition; hash partitioning would put several slices in the same one.
        window = Window.partitionBy(*slice_keys).orderBy(*order_by)
        local_df = sliced_df.repartitionById(num_slices, "_slice").withColumns(
            _exclusive_prefix_sums(amounts, window)
        )
        prefix_sums = {name: col(f"{name}_offset") + col(name) for name in amounts}
        return (
            join_null_safe(local_df, offsets_df, slice_keys)
            .withColumns(prefix_sums)
            .drop("_slice", *offsets)
        )


def _exclusive_prefix_sums(amounts: Amounts, window: WindowSpec) -> dict[str, Column]:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: coalesce(F.sum(amount).over(preceding_rows), lit(0))
        for name, amount in amounts.items()
    }


@dataclass(frozen=True)
class Grouping:
    """Grouping columns and the skew statistics used to choose a strategy for each group.

    ``oversized`` holds the keys of groups too large for one task (None if there are none), and
    ``oversized_total`` their total row count. ``ordinary_total`` is an optional upper bound on the total
    row count of the remaining groups.
    """

    keys: Sequence[str]
    oversized: DataFrame | None = None
    oversized_total: float = 0
    ordinary_total: float = 0

    @classmethod
    def bounded(cls, *keys: str) -> "Grouping":
        """Create a grouping whose groups cannot grow with the data, such as one row per calendar month."""
        return cls(keys)

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], limit: int | None = None
    ) -> "Grouping":
        """Detect oversized groups by counting rows per key, in a job that reads only the key columns.

        ``df`` may be any DataFrame whose groups are at least as large as those that will be processed.
        """
        return cls.from_counts(
            df.groupBy(*keys).agg(count("*").alias("row_count")), keys, limit
        )

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, keys: Sequence[str], limit: int | None = None
    ) -> "Grouping":
        """Detect oversized groups from a precomputed ``row_count`` per group."""
        limit = limit or max_group_rows(counts_df.sparkSession)
        # Null out the keys of groups within the limit, so they collapse to one row alongside the oversized groups.
        is_oversized = col("row_count") > limit
        group_cols = [
            is_oversized.alias("_large"),
            *[when(is_oversized, col(key)).alias(key) for key in keys],
        ]
        sizes_df = materialize(
            counts_df.groupBy(*group_cols).agg(F.sum("row_count").alias("row_count"))
        )
        total_exprs = [
            f"sum(row_count) FILTER (WHERE {predicate})"
            for predicate in ("_large", "NOT _large")
        ]
        oversized_total, ordinary_total = (
            total or 0 for total in sizes_df.selectExpr(*total_exprs).first()
        )
        oversized = (
            broadcast_if_small(sizes_df.filter("_large").select(*keys))
            if oversized_total
            else None
        )
        return cls(keys, oversized, oversized_total, ordinary_total)

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.oversized is None
            else join_null_safe(df, self.oversized, self.keys, "left_anti")
        )

    def oversized_rows(self, df: DataFrame) -> DataFrame:
        return join_null_safe(df, self.oversized, self.keys, "left_semi")

    def apply(
        self, df: DataFrame, compute: Callable[[DataFrame, Groups], DataFrame]
    ) -> DataFrame:
        """Run ``compute`` over all groups, choosing the strategy by group size."""
        return self.apply_jointly([df], lambda dfs, groups: compute(*dfs, groups))

    def apply_jointly(
        self, dfs: Sequence[DataFrame], compute: JointComputation
    ) -> DataFrame:
        """Like ``apply``, for multiple DataFrames. Oversized groups do not change the plan used for the rest."""
        whole_groups = WholeGroups(self.keys, self.ordinary_total)
        result_df = whole_groups.apply_jointly(
            list(map(self.ordinary_rows, dfs)), compute
        )
        if self.oversized is None:
            return result_df
        sliced_groups = SlicedGroups(self.keys, self.oversized_total)
        return result_df.unionByName(
            sliced_groups.apply_jointly(list(map(self.oversized_rows, dfs)), compute)
        )
