"""Filters for period grain, and for separating detail rows from the rollup rows published alongside them."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from milkshed.schemas import PERIOD_COLUMN
from milkshed.series import MONTHS, NATIONAL_TOTAL, OTHER_STATES, ANNUAL_PERIOD

Scope = Literal["total", "parts", "members"]

_SCOPE_PREDICATES: dict[Scope, str] = {
    "total": "is_us_total",
    "parts": "NOT is_us_total",
    "members": "NOT is_us_total AND NOT is_other_states",
}


def rollup_flags_sql(
    code_col: str = "state_alpha",
    total: str = NATIONAL_TOTAL,
    other: str = OTHER_STATES,
) -> dict[str, str]:
    """Return the SQL expression for each flag added by ``flag_rollup_rows``, keyed by column name."""
    return {
        "is_us_total": f"`{code_col}` = {total!r}",
        "is_other_states": f"`{code_col}` = {other!r}",
    }


def grain_sql(monthly: bool, period_col: str = PERIOD_COLUMN) -> str:
    """Return a SQL predicate that matches monthly rows if ``monthly`` is true, and annual rows otherwise."""
    return f"`{period_col}` IN ({', '.join(map(repr, MONTHS if monthly else [ANNUAL_PERIOD]))})"


def flag_rollup_rows(
    df: DataFrame,
    code_col: str = "state_alpha",
    total: str = NATIONAL_TOTAL,
    other: str = OTHER_STATES,
) -> DataFrame:
    """Add ``is_us_total`` and ``is_other_states`` flags. Exclude the total from sums to avoid double counting."""
    return df.withColumns(
        {
            name: expr(sql)
            for name, sql in rollup_flags_sql(code_col, total, other).items()
        }
    )


def filter_monthly_grain(df: DataFrame, period_col: str = PERIOD_COLUMN) -> DataFrame:
    """Keep rows whose period is exactly one of ``JAN`` to ``DEC``."""
    return df.filter(grain_sql(True, period_col))


def filter_annual_grain(df: DataFrame, period_col: str = PERIOD_COLUMN) -> DataFrame:
    """Keep rows whose period is exactly ``YEAR``."""
    return df.filter(grain_sql(False, period_col))


def filter_scope(
    df: DataFrame, scope: Scope, value_col: str | None = None
) -> DataFrame:
    """Filter flagged rows to the ``total``, its ``parts``, or the ``members`` (parts excluding "other states").

    If ``value_col`` is given, also drop rows where that column is null.
    """
    scoped_df = df.filter(_SCOPE_PREDICATES[scope])
    return scoped_df.filter(isnotnull(value_col)) if value_col else scoped_df


def filter_eligible_peers(
    df: DataFrame, value_col: str, complete_col: str = "is_complete_year"
) -> DataFrame:
    """Keep rows eligible for peer comparison: non-total rows with a complete period and a non-null value."""
    return filter_scope(df, "parts", value_col).filter(complete_col)
