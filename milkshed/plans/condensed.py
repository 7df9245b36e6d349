"""Pre-aggregated counts and sums of the monthly panel, computed without building the panel.

When a state-month has multiple rows in multiple series, the panel contains their Cartesian product. Its totals
can be derived from each series' own count and sum, so jobs that only aggregate the panel can skip the fan-out.
Any number of duplicates is then collapsed before the first shuffle.
"""

from pyspark.sql import DataFrame

from milkshed.operators.filters import flag_rollup_rows
from milkshed.operators.joins import union_by_name
from milkshed.operators.panel import pack_months, rollup_period, unpack_months
from milkshed.plans.intermediate import ANNUAL_YIELD
from milkshed.plans.staging import MONTH_DATE_EXPR
from milkshed.schemas import STATE

_MEASURE_AGGS = (
    {"milk_rows": "count(*)", "milk": "sum(milk_production_lb)"},
    {"rate_rows": "count(*)", "rate": "sum(milk_per_cow_lb)"},
    {
        "cow_rows": "count(*)",
        "cows": "sum(milk_cow_head)",
        "cow_numbers": "count(milk_cow_head)",
    },
)


def condensed_panel(
    production_df: DataFrame, per_cow_df: DataFrame, inventory_df: DataFrame
) -> DataFrame:
    """Return one row per state, name, FIPS code and month, representing ``panel_rows`` monthly panel rows.

    Each measure is summed over those rows, and ``cow_numbers`` counts those with a non-null inventory.
    """
    staged_dfs = (production_df, per_cow_df, inventory_df)
    join_keys = ["state_alpha", "year"]
    packed_df = pack_months(
        union_by_name(df.selectExpr(*STATE, "year", "month_num") for df in staged_dfs),
        [*STATE, "year"],
        {},
    )
    for df, aggs in zip(staged_dfs, _MEASURE_AGGS):
        packed_df = packed_df.join(
            pack_months(df, join_keys, aggs).drop("reported"), join_keys, "left"
        )

    # As in an outer join, a series with no rows still has a fan-out factor of 1.
    monthly_df = unpack_months(
        packed_df, [name for aggs in _MEASURE_AGGS for name in aggs]
    ).selectExpr(
        "*",
        "greatest(milk_rows, 1) AS milk_copies",
        "greatest(rate_rows, 1) AS rate_copies",
        "greatest(cow_rows, 1) AS cow_copies",
    )
    return flag_rollup_rows(monthly_df).selectExpr(
        *STATE,
        "year",
        MONTH_DATE_EXPR,
        "is_us_total",
        "milk_copies * rate_copies * cow_copies AS panel_rows",
        "milk * (rate_copies * cow_copies) AS milk_production_lb",
        "rate * (milk_copies * cow_copies) AS milk_per_cow_lb",
        "cows * (milk_copies * rate_copies) AS milk_cow_head",
        "cow_numbers * (milk_copies * rate_copies) AS cow_numbers",
    )


def build_annual_panel_from_condensed(condensed_df: DataFrame) -> DataFrame:
    """Roll up the condensed panel by year, matching the output of ``annual_panel`` on the full monthly panel."""
    sums = {
        "annual_production_lb": "milk_production_lb",
        ANNUAL_YIELD: "milk_per_cow_lb",
        "cows": "milk_cow_head",
        "cow_numbers": "cow_numbers",
        "months_reported": "panel_rows",
    }
    keys = [*STATE, "year", "is_us_total"]
    return rollup_period(condensed_df, keys, sums, means={}).selectExpr(
        *keys,
        "annual_production_lb",
        ANNUAL_YIELD,
        "try_divide(cows, cow_numbers) AS avg_milk_cow_head",
        "months_reported",
        "months_reported = 12 AS is_complete_year",
    )
