"""Dashboard reports built on the marts. National figures are published totals, never sums of states."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last

from milkshed.functions.labels import (
    label_month,
    label_number,
    label_percent,
    label_quantity,
)
from milkshed.operators.filters import filter_scope
from milkshed.operators.joins import union_by_name
from milkshed.operators.latest import latest_observation, latest_period_rows
from milkshed.operators.panel import get_distinct_entities, pivot_series
from milkshed.schemas import STATE

# The largest producers, shown by default in the trend chart.
CHART_STATES = ("CA", "WI", "ID", "TX")

Formats = Mapping[str, tuple[Callable[[str], Column], str]]

TREND_LABELS: Formats = {
    "month_label": (label_month, "month_date"),
    "yield_label": (label_number, "milk_per_cow_lb"),
    "production_label": (label_quantity, "milk_production_lb"),
    "trailing_label": (label_quantity, "rolling_12m_production_lb"),
    "change_label": (label_percent, "production_yoy_pct"),
}


def consolidation_movers(consolidation: DataFrame) -> DataFrame:
    """Return states in the latest year with any herd count, sorted by steepest decline since their base year."""
    states_df = filter_scope(
        latest_period_rows(consolidation, "year", "licensed_herds"), "members"
    )
    movers_df = states_df.select(
        "state_alpha",
        "state_name",
        "year",
        "licensed_herds",
        "cows_per_herd",
        "herds_index_2015",
    )
    return movers_df.orderBy(asc_nulls_last("herds_index_2015"), "state_alpha")


def latest_leaderboard(ranking: DataFrame) -> DataFrame:
    """Return the latest year's productivity ranking, sorted by rank."""
    score_cols = ("annual_milk_per_cow_lb", "mean_milk_per_cow_lb", "per_cow_zscore")
    leaderboard_df = ranking.select(
        *STATE, "year", *score_cols, "productivity_rank", "is_productivity_outlier"
    )
    return latest_period_rows(leaderboard_df, "year").orderBy(
        "productivity_rank", "state_alpha"
    )


def get_national_series(
    df: DataFrame, period_col: str, value_col: str, *extra_cols: str
) -> DataFrame:
    """Return the national rows with a non-null value, sorted by period."""
    return (
        filter_scope(df, "total", value_col)
        .select(period_col, value_col, *extra_cols)
        .orderBy(period_col)
    )


def national_herd_series(consolidation: DataFrame) -> DataFrame:
    """Return national licensed herd counts and cows per herd by year."""
    return get_national_series(consolidation, "year", "licensed_herds", "cows_per_herd")


def production_pivot(
    trends: DataFrame, states: Sequence[str] = CHART_STATES
) -> DataFrame:
    """Pivot monthly production to one column per state, named by its lowercase state code."""
    pivot_cols = {state.lower(): state for state in states}
    return pivot_series(
        filter_scope(trends, "parts"),
        "month_date",
        "state_alpha",
        "milk_production_lb",
        pivot_cols,
    )


def distinct_states(trends: DataFrame) -> DataFrame:
    """Return the distinct states available to the trend chart."""
    return get_distinct_entities(filter_scope(trends, "parts"), "state_alpha")


def kpi_snapshot(trends: DataFrame, consolidation: DataFrame) -> DataFrame:
    """Return one row of national KPIs from the latest month with rolling production and latest year with a herd count.

    The result is empty if either is missing.
    """
    monthly_cols = (
        "month_date",
        "rolling_12m_production_lb",
        "rolling_12m_milk_per_cow_lb",
        "production_yoy_pct",
    )
    annual_cols = ("year", "licensed_herds", "licensed_herds_yoy_pct")
    latest_dfs = [
        latest_observation(
            filter_scope(trends, "total", "rolling_12m_production_lb"), [], monthly_cols
        ),
        latest_observation(
            filter_scope(consolidation, "total", "licensed_herds"), [], annual_cols
        ),
    ]
    snapshot_df = union_by_name(latest_dfs).selectExpr(
        *[f"max({name}) AS {name}" for name in (*monthly_cols, *annual_cols)]
    )
    return snapshot_df.filter("month_date IS NOT NULL AND year IS NOT NULL")


# Maps each report name to its build function and input marts.
MART_REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "consolidation_movers": (consolidation_movers, ("herd_consolidation",)),
    "kpi_snapshot": (kpi_snapshot, ("production_trends", "herd_consolidation")),
    "latest_leaderboard": (latest_leaderboard, ("productivity_ranking",)),
    "national_herd_series": (national_herd_series, ("herd_consolidation",)),
    "production_pivot": (production_pivot, ("production_trends",)),
    "distinct_states": (distinct_states, ("production_trends",)),
}


def unpivot_report(name: str, report_df: DataFrame) -> DataFrame:
    """Unpivot a report to one row per input row and ``measure``, casting booleans to 1 or 0.

    If the report has no measure columns, each row is emitted once with a null measure.
    """
    column_types = dict(report_df.dtypes)
    key_types = {"state_alpha": "string", "year": "int", "month_date": "date"}
    measure_cols = [
        column
        for column, dtype in column_types.items()
        if dtype in ("double", "bigint", "boolean")
    ]
    stack_args = [f"'{column}', double(`{column}`)" for column in measure_cols]
    return report_df.selectExpr(
        f"'{name}' AS report",
        *[
            key if key in column_types else f"{dtype}(NULL) AS {key}"
            for key, dtype in key_types.items()
        ],
        f"stack({len(stack_args) or 1}, {', '.join(stack_args) or 'string(NULL), double(NULL)'}) AS (measure, amount)",
    )


def report_labels(df: DataFrame, formats: Formats) -> DataFrame:
    """Add formatted display columns. ``formats`` maps each new column to a formatter and its source column."""
    return df.withColumns(
        {
            name: formatter(source_col)
            for name, (formatter, source_col) in formats.items()
        }
    )


def build_kpi_cards(snapshot_df: DataFrame) -> DataFrame:
    """Format the ``kpi_snapshot`` row as four dashboard cards, one per row."""
    formatted_df = report_labels(
        snapshot_df,
        {
            "month": (label_month, "month_date"),
            "production": (label_quantity, "rolling_12m_production_lb"),
            "per_cow": (label_number, "rolling_12m_milk_per_cow_lb"),
            "growth": (label_percent, "production_yoy_pct"),
            "herds": (label_number, "licensed_herds"),
            "herd_growth": (label_percent, "licensed_herds_yoy_pct"),
        },
    )
    return formatted_df.selectExpr("""stack(4,
            'trailing_production', production, month, NULL,
            'trailing_yield', per_cow || ' lb', month, NULL,
            'production_change', growth, month, NULL,
            'licensed_herds', herds, string(year), herd_growth
        ) AS (card, value_label, period_label, change_label)""")
