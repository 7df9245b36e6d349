"""Milk production analyses aligned to calendar periods, so missing or duplicate rows cannot shift comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    when,
    year,
)

from milkshed.functions.measures import relative_change, safe_ratio
from milkshed.functions.parsing import (
    month_serial,
    parse_number,
    period_to_month,
    period_to_quarter,
    serial_to_month,
)
from milkshed.operators.groups import Grouping, Groups
from milkshed.operators.trends import rolling_sum, seasonal_change, with_trends
from milkshed.plans.staging import aggregate_monthly_values
from milkshed.schemas import PERIOD_COLUMN
from milkshed.series import INVENTORY, MONTHS, PRODUCTION, QUARTERS
from milkshed.sources.folders import materialize

MAJOR_PRODUCER_SHARE = 0.95


def prior_year_value(value_col: str, *keys: str) -> Column:
    """Return the previous year's value, or null if that year is missing. Assumes one row per ``keys`` and year."""
    window = Window.partitionBy(*keys).orderBy("year")
    return when(
        lag("year").over(window) == col("year") - 1, lag(value_col).over(window)
    )


def calendar_trends(production_df: DataFrame) -> DataFrame:
    """Gap-fill each state's monthly series, then add year-over-year change and a null-propagating rolling sum."""
    month_index = month_serial("month_date")
    next_month_index = lead(month_index).over(
        Window.partitionBy("state_alpha").orderBy("month_date")
    )
    # Explode each reported month into itself plus any missing months before the next reported one.
    ranges_df = aggregate_monthly_values({PRODUCTION: production_df}).withColumn(
        "until", coalesce(next_month_index - 1, month_index)
    )
    exploded_df = ranges_df.select(
        "*", posexplode(sequence(month_index, "until")).alias("step", "serial")
    )
    calendar_df = exploded_df.withColumn(
        "month_date", serial_to_month("serial")
    ).selectExpr(
        "state_alpha",
        "month_date",
        "step > 0 AS is_gap",
        "IF(step = 0, milk_production_lb, NULL) AS milk_production_lb",
    )
    trend_exprs = {
        "production_yoy_pct": seasonal_change("milk_production_lb", relative=True),
        "rolling_12m_production_lb": rolling_sum(
            "milk_production_lb", skip_nulls=False
        ),
    }
    return with_trends(
        calendar_df, Grouping.bounded("state_alpha"), ["month_date"], trend_exprs
    )


def pivot_quarter_values(
    production_df: DataFrame, predicate: str = "true"
) -> DataFrame:
    """Pivot production to one row per state, year and quarter.

    ``figure0`` holds the quarterly value and ``figure1`` to ``figure3`` hold the monthly values.
    ``predicate`` is a SQL condition on each row's ``number`` that selects the values to include.
    """
    month = period_to_month(PERIOD_COLUMN)
    quarter = coalesce(period_to_quarter(PERIOD_COLUMN), ((month + 2) / 3).cast("int"))
    parsed_df = production_df.filter(
        col(PERIOD_COLUMN).isin(*MONTHS, *QUARTERS)
    ).withColumns(
        {
            "quarter": quarter,
            "slot": coalesce((month - 1) % 3 + 1, lit(0)),
            "number": parse_number("value"),
        }
    )
    pivot_aggs = [
        expr(f"max(IF(slot = {slot} AND {predicate}, number, NULL)) AS figure{slot}")
        for slot in range(4)
    ]
    return parsed_df.groupBy("state_alpha", "year", "quarter").agg(*pivot_aggs)


def build_quarterly_panel(production_df: DataFrame) -> DataFrame:
    """Return production by state and quarter, using the published value or else the sum of all three months."""
    keys = ["state_alpha", "year", "quarter"]
    quarterly_df = pivot_quarter_values(production_df).selectExpr(
        "*", "figure1 + figure2 + figure3 AS summed"
    )
    panel_df = quarterly_df.selectExpr(
        *keys,
        "coalesce(figure0, summed) AS production_lb",
        """CASE WHEN figure0 IS NOT NULL THEN 'published' WHEN summed IS NOT NULL THEN 'months'
            ELSE 'incomplete' END AS basis""",
    )
    prior_production = prior_year_value("production_lb", "state_alpha", "quarter")
    return panel_df.withColumn(
        "production_yoy_pct", relative_change("production_lb", prior_production)
    )


def growth_decomposition(
    production_df: DataFrame, inventory_df: DataFrame
) -> DataFrame:
    """Decompose each state's annual production change into a cow-count effect and a yield effect.

    Both years need positive production and inventory in all twelve months. The effects sum to the total change.
    """
    monthly_df = aggregate_monthly_values(
        {PRODUCTION: production_df, INVENTORY: inventory_df}
    )
    annual_df = (
        monthly_df.filter("milk_production_lb > 0 AND milk_cow_head > 0")
        .groupBy("state_alpha", year("month_date").alias("year"))
        .agg(
            count("*").alias("months"),
            F.sum("milk_production_lb").alias("milk"),
            avg("milk_cow_head").alias("cows"),
        )
        .filter("months = 12")
        .withColumn("per_cow", safe_ratio("milk", "cows"))
    )
    prior_exprs = {
        f"prior_{name}": prior_year_value(name, "state_alpha")
        for name in ("milk", "cows", "per_cow")
    }
    with_prior_df = annual_df.withColumns(prior_exprs).filter("prior_milk IS NOT NULL")
    return with_prior_df.selectExpr(
        "state_alpha",
        "year",
        "milk - prior_milk AS production_change_lb",
        "(cows - prior_cows) * prior_per_cow AS cow_effect_lb",
        "(per_cow - prior_per_cow) * cows AS yield_effect_lb",
    )


def major_producers(
    production_df: DataFrame, major_share: float = MAJOR_PRODUCER_SHARE
) -> DataFrame:
    """Rank states by annual production, add their shares and flag the top states that together reach ``major_share``."""
    monthly_df = aggregate_monthly_values(
        {PRODUCTION: production_df}, members_only=True
    )
    annual_totals = monthly_df.groupBy("state_alpha", year("month_date").alias("year"))
    annual_totals = materialize(
        annual_totals.agg(F.sum("milk_production_lb").alias("production_lb")).filter(
            "production_lb > 0"
        )
    )
    sort_order = [desc("production_lb"), "state_alpha"]

    def add_running_totals(df: DataFrame, year_groups: Groups) -> DataFrame:
        df = year_groups.with_totals_before(
            df, {"states_before": lit(1), "milk_before": "production_lb"}, sort_order
        )
        # Derive the total from the running sum so the last cumulative share is exactly 1.
        return year_groups.with_aggregates(
            df, {"milk": expr("max(milk_before + production_lb)")}
        )

    ranked_df = Grouping.measure(annual_totals, ["year"]).apply(
        annual_totals, add_running_totals
    )
    return ranked_df.selectExpr(
        *annual_totals.columns,
        "states_before + 1 AS producer_rank",
        "production_lb / milk AS share",
        "(milk_before + production_lb) / milk AS cumulative_share",
        f"milk_before / milk < {major_share}D AS is_major",
    )


def compute_concentration(producers_df: DataFrame) -> DataFrame:
    """Compute annual production concentration metrics from the output of ``major_producers``.

    The Herfindahl index is the sum of squared shares. The Gini coefficient is 0 if all states are equal.
    """
    return producers_df.groupBy("year").agg(
        count("*").alias("n_states"),
        count_if("is_major").alias("major_states"),
        F.max("share").alias("top_share"),
        expr("sum(share * share) AS herfindahl_index"),
        expr("(count(*) + 1 - 2 * sum(producer_rank * share)) / count(*) AS gini"),
    )
