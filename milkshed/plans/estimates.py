"""Statistical models of the dairy series: adjusted benchmarks, forecasts, imputation and structural breaks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    ln,
    regr_slope,
)

from milkshed.functions.measures import ZSCORE_THRESHOLD
from milkshed.functions.parsing import month_serial, serial_to_month
from milkshed.operators.clipping import sigma_clip
from milkshed.operators.clustering import k_means
from milkshed.operators.effects import fit_entity_effects
from milkshed.operators.groups import Grouping
from milkshed.operators.joins import union_by_name
from milkshed.operators.latest import latest_period
from milkshed.operators.timeseries import fit_trend_and_season, detect_level_shifts
from milkshed.plans.intermediate import ANNUAL_YIELD, filter_yield_peers
from milkshed.plans.production import pivot_quarter_values
from milkshed.plans.quality import YIELD_BAND
from milkshed.plans.staging import aggregate_monthly_values, stage_series
from milkshed.series import HERDS, INVENTORY, NATIONAL_TOTAL, PRODUCTION, YIELD, Series
from milkshed.sources.folders import materialize

FORECAST_MONTHS = 12
MIN_TRAINING_MONTHS = 24
# Number of most recent months whose median level is the forecast baseline.
RECENT_MONTHS = 6
# Larger log residuals are treated as data errors and excluded from the nationwide month effect.
MAX_RESIDUAL = 0.1


def compute_clipped_benchmark(
    annual_df: DataFrame, threshold: float = ZSCORE_THRESHOLD, max_rounds: int = 50
) -> DataFrame:
    """Return yearly peer statistics after removing outliers by iterative sigma clipping."""
    peers_df = filter_yield_peers(annual_df)
    return sigma_clip(
        peers_df,
        Grouping.measure(peers_df, ["year"]),
        ANNUAL_YIELD,
        threshold,
        max_rounds,
    ).selectExpr(
        "year",
        "n_peers AS n_states",
        "n_kept",
        "rounds",
        "mean AS mean_kept_lb",
        "stddev AS stddev_kept_lb",
        "low AS min_kept_lb",
        "high AS max_kept_lb",
    )


def coverage_adjusted_yield(per_cow_df: DataFrame) -> DataFrame:
    """Return each state's mean yield within ``YIELD_BAND``, adjusted for the effects of the months it reported."""
    yields_df = _get_monthly_values(YIELD, per_cow_df).filter(
        col("figure").between(*YIELD_BAND)
    )
    return fit_entity_effects(yields_df, "state_alpha", "month", "figure").selectExpr(
        "state_alpha",
        "n_periods AS months_used",
        "mean AS mean_yield_lb",
        "level AS adjusted_yield_lb",
    )


def estimate_herd_decline(
    herds_df: DataFrame, years_ahead: int = 5, min_years: int = 3
) -> DataFrame:
    """Fit an exponential trend to each state's licensed herd count and project it ``years_ahead`` years forward."""
    counts_df = (
        stage_series(herds_df, HERDS)
        .groupBy("state_alpha", "year")
        .agg(F.max("licensed_herds").alias("herds"))
    )
    by_state = counts_df.filter("herds > 0").groupBy("state_alpha")
    fits_df = by_state.agg(
        count("*").alias("years_used"),
        F.max("year").alias("last_year"),
        avg("year").alias("mean_year"),
        avg(ln("herds")).alias("mean_log"),
        regr_slope(ln("herds"), "year").alias("slope"),
    )
    return fits_df.filter(f"years_used >= {min_years}").selectExpr(
        "state_alpha",
        "years_used",
        "last_year",
        "exp(slope) AS yearly_factor",
        f"exp(mean_log + slope * (last_year + {years_ahead} - mean_year)) AS projected_herds",
    )


def production_outlook(production_df: DataFrame) -> DataFrame:
    """Forecast the twelve months after the latest month with data, alongside prior-year values."""
    return (
        _forecast(production_df, held_out=0)
        .drop("actual_lb")
        .filter(col("month_date") <= date.max)
    )


def backtest_production(production_df: DataFrame) -> DataFrame:
    """Forecast the last twelve months using only earlier data, alongside actual and prior-year values."""
    return _forecast(production_df, held_out=FORECAST_MONTHS)


def _forecast(production_df: DataFrame, held_out: int) -> DataFrame:
    """Forecast each state with enough history from its own exponential trend, seasonality and recent level."""
    actuals_df = materialize(
        _get_monthly_values(PRODUCTION, production_df).drop("month_date")
    )
    start_month = (latest_period(actuals_df, "month").first().month or 0) + 1 - held_out

    training_counts_df = (
        actuals_df.filter(f"month < {start_month}").groupBy("state_alpha").count()
    )
    horizon_df = training_counts_df.filter(
        f"count >= {MIN_TRAINING_MONTHS}"
    ).selectExpr(
        "state_alpha",
        f"explode(sequence({start_month}, {start_month + FORECAST_MONTHS - 1})) AS month",
        "true AS wanted",
    )
    monthly_df = (
        union_by_name([actuals_df, horizon_df])
        .repartition("state_alpha")
        .groupBy("state_alpha", "month")
        .agg(F.max("figure").alias("figure"), F.max("wanted").alias("wanted"))
        .withColumn("learn", expr(f"IF(month < {start_month}, ln(figure), NULL)"))
    )
    descending_window = "PARTITION BY state_alpha ORDER BY month DESC"
    fitted_df = fit_trend_and_season(
        monthly_df, "state_alpha", "month", "learn"
    ).selectExpr(
        "*",
        f"count(level) OVER ({descending_window} ROWS UNBOUNDED PRECEDING) <= {RECENT_MONTHS} AS is_recent",
        f"max(figure) OVER ({descending_window} RANGE BETWEEN 12 FOLLOWING AND 12 FOLLOWING) AS naive_lb",
    )
    log_forecast = expr(
        "shape + median(IF(is_recent, level, NULL)) OVER (PARTITION BY state_alpha)"
    )
    return (
        fitted_df.withColumns(
            {
                "month_date": serial_to_month("month"),
                "forecast_lb": _clamped_exp(log_forecast),
            }
        )
        .filter("wanted")
        .selectExpr(
            "state_alpha",
            "month_date",
            "figure AS actual_lb",
            "naive_lb",
            "forecast_lb",
        )
    )


def impute_yield(per_cow_df: DataFrame) -> DataFrame:
    """Estimate ``missing`` monthly yields, plus a 10% ``holdout`` of known yields for evaluation.

    Each estimate combines the state's trend, seasonality and yearly level with the nationwide month effect.
    """
    is_holdout_sql = (
        "(year(month_date) + month(month_date) + ascii(state_alpha)) % 10 = 0"
    )
    kind_sql = f"CASE WHEN figure IS NULL THEN 'missing' WHEN {is_holdout_sql} THEN 'holdout' END"
    monthly_df = (
        _get_monthly_values(YIELD, per_cow_df, keep="figure IS NULL OR figure > 0")
        .selectExpr("*", f"{kind_sql} AS kind")
        .selectExpr("*", "IF(kind IS NULL, ln(figure), NULL) AS learn")
    )
    level_sql = """coalesce(median(level) OVER (PARTITION BY state_alpha, month div 12),
        median(level) OVER (PARTITION BY state_alpha))"""
    fitted_df = fit_trend_and_season(monthly_df, "state_alpha", "month", "learn")
    fitted_df = materialize(
        fitted_df.selectExpr(*monthly_df.columns, f"shape + {level_sql} AS fit").filter(
            "fit IS NOT NULL"
        )
    )

    # Sum as integers scaled by 1e9 so the effects are deterministic regardless of summation order.
    month_effect = expr("sum(bigint((learn - fit) * 1e9)) / count(*) / 1e9 AS effect")
    effects_df = (
        fitted_df.filter(f"abs(learn - fit) <= {MAX_RESIDUAL}")
        .groupBy("month")
        .agg(month_effect)
    )
    # One row per calendar month, so small enough to broadcast at any scale.
    targets_df = fitted_df.filter("kind IS NOT NULL").join(
        broadcast(effects_df), "month", "left"
    )
    estimate = _clamped_exp(expr("fit + coalesce(effect, 0)")).alias("estimate_lb")
    return targets_df.select(
        "state_alpha", "month_date", "kind", col("figure").alias("actual_lb"), estimate
    )


def split_quarters(production_df: DataFrame) -> DataFrame:
    """Disaggregate each published state quarter into three monthly estimates that sum to it, alongside any actuals.

    Each month is weighted by its day count, the quarter's seasonal profile, and a quadratic fitted to the
    state's deviations from the typical change since the previous quarter and into the next. Seasonal profiles
    and typical changes are estimated from the national total and from quarters published only as three months,
    so the monthly actuals in the output never leak into the estimates.
    """
    positions = (1, 2, 3)
    day_count_exprs = {
        f"days{position}": f"day(last_day(make_date(year, quarter * 3 + {position - 3}, 1)))"
        for position in positions
    }
    window_template = "OVER (PARTITION BY state_alpha ORDER BY year * 4 + quarter RANGE BETWEEN {0} AND {0})"
    quarters_df = materialize(
        pivot_quarter_values(production_df, "number > 0")
        .withColumns({name: expr(sql) for name, sql in day_count_exprs.items()})
        .selectExpr(
            "*",
            "figure1 + figure2 + figure3 AS summed",
            "days1 + days2 + days3 AS days",
        )
        .selectExpr("*", "ln(coalesce(figure0, summed) / days) AS level")
        .selectExpr(
            *(
                "state_alpha",
                "year",
                "quarter",
                "figure0",
                "figure1",
                "figure2",
                "figure3",
                *day_count_exprs,
            ),
            *[
                f"ln(figure{position} / summed * days / days{position}) AS course{position}"
                for position in positions
            ],
            f"level - max(level) {window_template.format('1 PRECEDING')} AS step_in",
            f"max(level) {window_template.format('1 FOLLOWING')} - level AS step_out",
        )
    )

    def mean_within_limit(value_col: str, limit: float) -> Column:
        # Sum as integers scaled by 1e9 so the means are deterministic regardless of summation order.
        scaled_inlier_sql = (
            f"bigint(IF(abs({value_col}) <= {limit}, {value_col}, NULL) * 1e9)"
        )
        return expr(
            f"try_divide(sum({scaled_inlier_sql}), count({scaled_inlier_sql})) / 1e9 AS usual_{value_col}"
        )

    training_df = quarters_df.filter(
        f"figure0 IS NULL OR state_alpha = '{NATIONAL_TOTAL}'"
    )
    step_aggs = [
        mean_within_limit(step_col, 2 * MAX_RESIDUAL)
        for step_col in ("step_in", "step_out")
    ]
    seasonality_df = training_df.groupBy("quarter").agg(
        *[
            mean_within_limit(f"course{position}", MAX_RESIDUAL)
            for position in positions
        ],
        *step_aggs,
    )

    def build_deviation_sql(step_col: str) -> str:
        deviation_sql = f"{step_col} - coalesce(usual_{step_col}, 0)"
        return f"IF(abs({deviation_sql}) <= {MAX_RESIDUAL}, {deviation_sql}, 0) AS own_{step_col}"

    def build_weight_sql(position: int) -> str:
        offset = (position - 2) / 3
        quadratic_sql = f"(own_step_out + own_step_in) * {offset / 2}D + (own_step_out - own_step_in) * {offset**2 / 2}D"
        return f"days{position} * exp(coalesce(usual_course{position}, 0) + {quadratic_sql}) AS weight{position}"

    def build_month_row_sql(position: int) -> str:
        estimate_sql = f"figure0 * (weight{position} / (weight1 + weight2 + weight3))"
        return f"make_date(year, quarter * 3 + {position - 3}, 1), figure0, figure{position}, {estimate_sql}"

    # seasonality_df has one row per quarter of the year, so it is small enough to broadcast at any scale.
    published_df = quarters_df.filter(
        f"figure0 IS NOT NULL AND state_alpha <> '{NATIONAL_TOTAL}'"
    )
    return (
        published_df.join(broadcast(seasonality_df), "quarter", "left")
        .selectExpr(
            "*", build_deviation_sql("step_in"), build_deviation_sql("step_out")
        )
        .selectExpr("*", *map(build_weight_sql, positions))
        .selectExpr(
            "state_alpha",
            f"stack(3, {', '.join(map(build_month_row_sql, positions))}) AS (month_date, quarter_lb, actual_lb, estimate_lb)",
        )
    )


def peer_groups(per_cow_df: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster states with k-means on their median yield for each of the twelve calendar months."""
    yields_df = _get_monthly_values(YIELD, per_cow_df, keep="figure IS NOT NULL")
    medians_sql = ", ".join(
        f"median(figure) FILTER (WHERE month % 12 = {month})" for month in range(12)
    )
    profiles_df = yields_df.groupBy("state_alpha").agg(
        expr(f"array({medians_sql}) AS profile")
    )
    return k_means(
        profiles_df.filter("size(array_compact(profile)) = 12"),
        "profile",
        12,
        num_clusters,
    ).selectExpr(
        "state_alpha",
        "aggregate(profile, 0D, (total, entry) -> total + entry) / 12 AS profile_mean_lb",
        "cluster AS peer_group",
        "distance AS distance_lb",
    )


def detect_inventory_breaks(
    inventory_df: DataFrame,
    window_size: int = 6,
    min_shift: float = 0.03,
    min_score: float = 6.0,
) -> DataFrame:
    """Return the months where a state's cow inventory has a sustained level shift, with the levels before and after.

    ``min_shift`` is the approximate minimum relative change. ``score`` is the shift as a multiple of the
    state's typical monthly noise, and is null if that noise is zero.
    """
    log_inventory_df = _get_monthly_values(
        INVENTORY, inventory_df, members_only=False
    ).withColumn("log_head", ln("figure"))
    return detect_level_shifts(
        log_inventory_df,
        "state_alpha",
        "month",
        "log_head",
        window_size,
        min_shift,
        min_score,
    ).selectExpr(
        "state_alpha",
        "month_date AS break_month",
        "exp(before) AS head_before",
        "exp(after) AS head_after",
        "expm1(after - before) AS shift_pct",
        "score",
    )


def _get_monthly_values(
    series: Series,
    raw_df: DataFrame,
    keep: str = "figure > 0",
    members_only: bool = True,
) -> DataFrame:
    """Return each state's monthly value as ``figure``, with ``month_date`` and a sequential ``month`` index."""
    monthly_df = aggregate_monthly_values(
        {series: raw_df}, members_only
    ).withColumnRenamed(series.measure, "figure")
    return monthly_df.filter(keep).withColumn("month", month_serial("month_date"))


def _clamped_exp(log_value: Column) -> Column:
    """Exponentiate with a clamped input, so the result stays finite and positive even for extreme extrapolations."""
    return exp(least(greatest(log_value, lit(-700.0)), lit(700.0)))
