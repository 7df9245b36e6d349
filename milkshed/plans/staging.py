"""Staging: parse raw text rows into typed rows at a single grain, without deduplication or unit conversion."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from milkshed.functions.parsing import month_sql, number_sql
from milkshed.operators.filters import filter_scope, grain_sql, rollup_flags_sql
from milkshed.operators.joins import union_by_name
from milkshed.operators.panel import pack_months, unpack_months
from milkshed.schemas import PERIOD_COLUMN
from milkshed.series import Series
from milkshed.sources.warehouse import View

MONTH_DATE_EXPR = "make_date(year, month_num, 1) AS month_date"


def staging_view(series: Series) -> View:
    """Define a series' staging view: its monthly or annual rows, with a numeric value and rollup flags."""
    month_expr = month_sql(PERIOD_COLUMN)
    date_exprs = (
        [
            f"{month_expr} AS month_num",
            f"make_date(year, {month_expr}, 1) AS month_date",
        ]
        if series.is_monthly
        else []
    )
    flag_exprs = [f"{expr} AS {name}" for name, expr in rollup_flags_sql().items()]
    area_exprs = ["state_name", "state_alpha", "state_fips", *flag_exprs]
    measure_expr = f"{number_sql('value')} AS {series.measure}"
    return View(
        ["year", *date_exprs, *area_exprs, measure_expr, "short_desc", "unit_desc"],
        grain_sql(series.is_monthly),
    )


def stage_series(raw_df: DataFrame, series: Series) -> DataFrame:
    """Apply a series' ``staging_view`` to the given raw rows."""
    return staging_view(series)(raw_df)


def union_series(tables: Mapping[Series, DataFrame]) -> DataFrame:
    """Union the tables of several series, adding a leading ``series`` column."""
    return union_by_name(
        df.selectExpr(f"'{series.name}' AS series", "*")
        for series, df in tables.items()
    )


def aggregate_monthly_values(
    raw_tables: Mapping[Series, DataFrame], members_only: bool = False
) -> DataFrame:
    """Aggregate to one row per state and month present in the input, with the maximum value of each series.

    Each state then has at most one row per calendar month, so per-state windows and collected lists stay
    bounded regardless of the raw data. They also need no further shuffle: each state-year is packed into
    one row, repartitioned by state and then unpacked.
    """
    staged_df = union_by_name(
        stage_series(df, series) for series, df in raw_tables.items()
    )
    if members_only:
        staged_df = filter_scope(staged_df, "members")
    agg_exprs = {series.measure: f"max({series.measure})" for series in raw_tables}
    packed_df = pack_months(staged_df, ["state_alpha", "year"], agg_exprs).repartition(
        "state_alpha"
    )
    return unpack_months(packed_df, agg_exprs).selectExpr(
        "state_alpha", MONTH_DATE_EXPR, *agg_exprs
    )
