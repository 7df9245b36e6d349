"""Period-over-period changes, rolling sums and baseline indexes per entity.

All offsets count rows, not calendar periods: if a month is missing, a lag of twelve rows spans thirteen
months. Fill calendar gaps first where that matters.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from milkshed.functions.measures import relative_change, safe_ratio
from milkshed.operators.groups import Grouping, Groups, Order


@dataclass(frozen=True)
class Trend:
    """An expression over an ordered window, and the number of preceding rows it reads."""

    lookback: int
    over: Callable[[WindowSpec], Column]


def lagged_value(value_col: str, lag: int = 1) -> Trend:
    """Return the value ``lag`` rows earlier."""
    return Trend(lag, F.lag(value_col, lag).over)


def first(value_col: str) -> Trend:
    """Return the value in the entity's first row, even if it is null."""
    return Trend(
        0,
        lambda window: F.first(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )


def seasonal_change(value_col: str, lag: int = 12, relative: bool = False) -> Trend:
    """Return the change from the value ``lag`` rows earlier, as a fraction of that value if ``relative`` is set."""

    def compute_change(window: WindowSpec) -> Column:
        prior = lagged_value(value_col, lag).over(window)
        return relative_change(value_col, prior) if relative else col(value_col) - prior

    return Trend(lag, compute_change)


def period_change(value_col: str, relative: bool = False) -> Trend:
    """Return the change from the previous row."""
    return seasonal_change(value_col, 1, relative)


def rolling_sum(
    value_col: str, window_size: int = 12, skip_nulls: bool = True
) -> Trend:
    """Return the sum of the last ``window_size`` rows, or null until the window is full.

    If ``skip_nulls`` is false, the sum is also null when any value in the window is null.
    """

    def compute_sum(window: WindowSpec) -> Column:
        frame = window.rowsBetween(1 - window_size, 0)
        if skip_nulls:
            # Checking for the frame's first row with lag is O(1), whereas count would scan the whole frame.
            is_full = F.lag(lit(True), window_size - 1).over(window)
        else:
            is_full = count(value_col).over(frame) == window_size
        return when(is_full, F.sum(value_col).over(frame))

    return Trend(window_size - 1, compute_sum)


def baseline_index(value_col: str) -> Trend:
    """Return the value indexed to 100 at the entity's first row, or null if that baseline is null or zero."""
    return Trend(
        0,
        lambda window: safe_ratio(
            100.0 * col(value_col), first(value_col).over(window)
        ),
    )


def with_trends(
    df: DataFrame,
    grouping: Grouping | Groups,
    order: Order,
    trends: Mapping[str, Trend],
) -> DataFrame:
    """Add the named trend columns using a single sort per entity.

    A measured ``Grouping`` allocates tasks by row count. Callers passing ``Groups`` must partition the input first.
    """
    lookback = max(trend.lookback for trend in trends.values())

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {name: trend.over(window) for name, trend in trends.items()}

    def add_trend_columns(subset_df: DataFrame, groups: Groups) -> DataFrame:
        partitioned_df = (
            groups.arrange(subset_df) if isinstance(grouping, Grouping) else subset_df
        )
        return groups.with_history(partitioned_df, order, lookback, build_columns)

    return grouping.apply(df, add_trend_columns)
