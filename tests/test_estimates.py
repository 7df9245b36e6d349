"""Tests for fitted models against NumPy reference implementations, holdout data and synthetic ground truth."""

import math
import random
import statistics
from datetime import date

import numpy as np
import pandas as pd
import pytest

from milkshed.jobs import analyses
from milkshed.operators.clipping import sigma_clip
from milkshed.operators.effects import fit_entity_effects
from milkshed.operators.groups import Grouping
from milkshed.plans import estimates
from milkshed.statements import expand_statements
from tests.support import (
    assert_same_rows,
    make_df,
    make_monthly_rows,
    make_raw_df,
    make_raw_row,
    collect_rows,
    run_sql,
)


def load_state_values(data_dir, series):
    query = f"""SELECT *, year * 12 + month_num AS serial FROM $month_figures
        WHERE series = '{series}' AND state_alpha NOT IN ('US', 'OT')"""
    return run_sql(data_dir, expand_statements(query)).df()


def median_relative_error(estimate, actual):
    return (estimate / actual - 1).abs().median()


def make_seasonal_history(num_months):
    return [
        2000 * 1.002**month * (1 + 0.05 * math.sin(month % 12))
        for month in range(num_months)
    ]


def month_index_to_date(month_index):
    return date((month_index - 1) // 12, (month_index - 1) % 12 + 1, 1)


def reference_clipped_benchmark(values, max_rounds=50):
    retained, rounds = list(values), 0
    while rounds < max_rounds and len(set(retained)) > 1:
        mean, stddev = statistics.fmean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) < 2 * stddev]
        if len(inliers) == len(retained):
            break
        retained, rounds = inliers, rounds + 1
    stddev = statistics.stdev(retained) if len(retained) > 1 else None
    return (
        len(values),
        len(retained),
        rounds,
        statistics.fmean(retained),
        stddev,
        min(retained),
        max(retained),
    )


@pytest.mark.parametrize(
    ("limit", "max_rounds"), [(1000, 50), (1000, 2), (3, 50), (3, 2)]
)
def test_sigma_clip_within_and_across_tasks(spark, limit, max_rounds):
    groups = {
        "masked": [*map(float, range(12)), 40.0, 400.0, 4000.0, 4000.0],
        None: [0.1] * 9 + [5.0],
        "on the line": [-2.0, 2.0] + [0.0] * 7,
        "lone": [7.0],
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    clipped_df = sigma_clip(
        df, Grouping.measure(df, ["key"], limit), "x", 2.0, max_rounds
    )
    assert_same_rows(
        clipped_df,
        [
            (key, *reference_clipped_benchmark(values, max_rounds))
            for key, values in groups.items()
        ],
    )


def test_clipped_benchmark(spark, medium_dir):
    values_by_year = run_sql(
        medium_dir,
        expand_statements("SELECT year, list(x) FROM $yield_peers GROUP BY year"),
    ).fetchall()
    expected = [
        (year, *reference_clipped_benchmark(values)) for year, values in values_by_year
    ]
    assert_same_rows(analyses.clipped_peer_benchmark(spark, medium_dir), expected)


def reference_least_squares_levels(panel):
    """Fit two-way fixed effects by least squares. ``panel`` must have entity, period and value columns."""
    by_entity = panel.groupby("entity")
    period_dummies = pd.get_dummies(panel.period, dtype=float)
    design = period_dummies - period_dummies.groupby(panel.entity).transform("mean")
    effects = np.linalg.lstsq(
        design, panel.value - by_entity.value.transform("mean"), rcond=1e-10
    )[0]
    levels = (panel.value - period_dummies @ effects).groupby(panel.entity).mean()
    return [
        (entity, len(rows), float(rows.value.mean()), float(levels[entity]))
        for entity, rows in by_entity
    ]


@pytest.mark.parametrize("max_dense_periods", [1000, 1], ids=["matrix", "matrix-free"])
def test_effects_are_centred_within_each_connected_component(spark, max_dense_periods):
    main_component = [
        ("a", 1, 10.0),
        ("a", 2, 14.0),
        ("b", 2, 20.0),
        ("b", 3, 21.0),
        ("c", 3, 5.0),
        ("c", 1, 2.0),
    ]
    main_component += [("d", 3, 8.0)]
    other_components = [
        ("e", 7, 30.0),
        ("e", 9, 34.0),
        ("f", 9, 50.0),
        ("lone", 20, 6.0),
    ]
    df = make_df(
        spark,
        main_component + other_components,
        "entity string, period int, value double",
    )
    expected = reference_least_squares_levels(
        pd.DataFrame(main_component + other_components, columns=df.columns)
    )
    assert ("f", 1, 50.0, pytest.approx(48.0)) in expected
    assert_same_rows(
        fit_entity_effects(df, "entity", "period", "value", max_dense_periods), expected
    )


@pytest.mark.parametrize("tables", ["messy_dir", "small_dir"])
def test_coverage_adjusted_yield(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    yields = load_state_values(data_dir, "yield").query("1200 <= figure <= 2600")
    panel = yields.rename(
        columns={"state_alpha": "entity", "serial": "period", "figure": "value"}
    )
    assert_same_rows(
        analyses.coverage_adjusted_yield(spark, data_dir),
        reference_least_squares_levels(panel),
    )


def test_herd_decline(spark, small_dir):
    herds_sql = "SELECT state_alpha, year, max(licensed_herds) AS herds FROM $stage_herds GROUP BY ALL HAVING herds > 0"
    expected = []
    for state, rows in (
        run_sql(small_dir, expand_statements(herds_sql)).df().groupby("state_alpha")
    ):
        if len(rows) >= 3:
            last_year = int(rows.year.max())
            slope, intercept = np.polyfit(rows.year - last_year, np.log(rows.herds), 1)
            expected.append(
                (
                    state,
                    len(rows),
                    last_year,
                    math.exp(slope),
                    math.exp(intercept + 5 * slope),
                )
            )
    assert_same_rows(analyses.herd_decline_trend(spark, small_dir), expected)


def test_forecasts_beat_seasonal_naive_baseline_on_holdout_months(spark, medium_dir):
    production = load_state_values(medium_dir, "production").query("figure > 0")
    last_month = production.serial.max()
    actuals = production.set_index(["state_alpha", "serial"]).figure.to_dict()
    training_counts = production[
        production.serial <= last_month - 12
    ].state_alpha.value_counts()
    expected = [
        (
            state,
            month_index_to_date(month),
            actuals.get((state, month)),
            actuals.get((state, month - 12)),
        )
        for state in training_counts[training_counts >= 24].index
        for month in range(last_month - 11, last_month + 1)
    ]
    result = analyses.forecast_production(spark, medium_dir)
    assert_same_rows(result.drop("forecast_lb"), expected)
    scored = result.toPandas().dropna()
    assert median_relative_error(
        scored.forecast_lb, scored.actual_lb
    ) < 0.6 * median_relative_error(scored.naive_lb, scored.actual_lb)


def test_forecasts_ignore_holdout_months_and_are_robust_to_bad_values(spark):
    history = make_seasonal_history(96)
    corrupted_history = [
        *history[:30],
        history[30] * 10,
        "(D)",
        ...,
        0,
        *history[34:84],
    ]
    short_history_rows = make_monthly_rows("SHORT", 2020, [5] * 23)

    def run_backtest(holdout_values):
        result = estimates.backtest_production(
            make_raw_df(
                spark,
                make_monthly_rows("A", 2015, corrupted_history + holdout_values),
                short_history_rows,
            )
        )
        return [
            forecast
            for (forecast,) in collect_rows(result.orderBy("month_date"), "forecast_lb")
        ]

    assert (
        run_backtest(history[84:])
        == run_backtest([1] * 12)
        == pytest.approx(history[84:], rel=1e-3)
    )


def test_outlook_starts_after_last_observed_month(spark):
    history = make_seasonal_history(48)
    outlook = estimates.production_outlook(
        make_raw_df(spark, make_monthly_rows("A", 2015, history[:36]))
    ).orderBy("month_date")
    months, naive_forecasts, forecasts = zip(
        *collect_rows(outlook, "month_date", "naive_lb", "forecast_lb")
    )
    assert list(months) == [date(2018, month, 1) for month in range(1, 13)]
    assert [*naive_forecasts, *forecasts] == pytest.approx(history[24:])


def test_imputation_beats_state_median_baseline_on_holdout_values(spark, medium_dir):
    yields = load_state_values(medium_dir, "yield")
    split_key = yields.year + yields.month_num + yields.state_alpha.str[0].map(ord)
    is_holdout = (yields.figure > 0) & (split_key % 10 == 0)
    medians = (
        yields[(yields.figure > 0) & ~is_holdout].groupby("state_alpha").figure.median()
    )
    has_training_data = yields.state_alpha.isin(medians.index)

    result = analyses.impute_suppressed_yield(spark, medium_dir).toPandas()
    expected_counts = {
        "holdout": (is_holdout & has_training_data).sum(),
        "missing": (yields.figure.isna() & has_training_data).sum(),
    }
    assert result.kind.value_counts().to_dict() == expected_counts
    scored = result.dropna()
    baseline = scored.state_alpha.map(medians)
    assert median_relative_error(
        scored.estimate_lb, scored.actual_lb
    ) < 0.25 * median_relative_error(baseline, scored.actual_lb)


def test_imputation_does_not_leak_holdout_values_and_requires_training_data(spark):
    def run_imputation(may_value):
        # May 2020 falls in the holdout set for state A (first code point 65).
        rows = make_monthly_rows(
            "A", 2020, [2000, "(D)", 0, 2000, may_value]
        ) + make_monthly_rows("UNTRAINED", 2020, ["(D)", -5])
        result = estimates.impute_yield(make_raw_df(spark, rows)).orderBy("month_date")
        return collect_rows(result, "state_alpha", "kind", "estimate_lb")

    assert (
        run_imputation(2000)
        == run_imputation(9)
        == [
            ("A", "missing", pytest.approx(2000)),
            ("A", "holdout", pytest.approx(2000)),
        ]
    )


def test_peer_groups_are_deterministic_and_tighter_than_quintiles(spark, medium_dir):
    profiles = (
        load_state_values(medium_dir, "yield")
        .pivot_table("figure", "state_alpha", "month_num", "median")
        .dropna()
    )
    runs = [
        analyses.cluster_peer_groups(spark, medium_dir).toPandas() for _ in range(2)
    ]
    first, second = (run.set_index("state_alpha") for run in runs)
    groups = first.peer_group.sort_index()
    assert groups.index.equals(profiles.index) and groups.equals(
        second.peer_group.sort_index()
    )

    centroids = profiles.groupby(groups).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert first.distance_lb.sort_index().to_numpy() == pytest.approx(
        distances[range(len(groups)), groups]
    )
    assert (distances.argmin(axis=1) == groups).mean() >= 0.95

    quintiles = pd.qcut(profiles.mean(axis=1).rank(method="first"), 5, labels=False)
    assert (first.distance_lb**2).sum() <= (
        (profiles - profiles.groupby(quintiles).transform("mean")) ** 2
    ).sum().sum()


def test_identical_profiles_share_a_cluster_with_fewer_states_than_clusters(spark):
    states = {
        "A": [2000] * 12,
        "B": [2000] * 12,
        "C": [1500] * 12,
        "PARTIAL": [2000] * 11,
    }
    raw_df = make_raw_df(
        spark,
        *[make_monthly_rows(state, 2020, values) for state, values in states.items()],
    )
    a, b, c = estimates.peer_groups(raw_df).orderBy("state_alpha").collect()
    assert a.peer_group == b.peer_group != c.peer_group
    assert (a.distance_lb, c.distance_lb, c.profile_mean_lb) == (0, 0, 1500)


def test_only_sustained_level_shifts_are_detected_as_breaks(spark):
    rng = random.Random(6)

    def make_history(state, factors):
        values = [
            50_000 * 0.99**month * (1 + rng.gauss(0, 0.002)) * factor
            for month, factor in enumerate(factors)
        ]
        return make_monthly_rows(state, 2015, values)

    raw_df = make_raw_df(
        spark,
        make_history("STEADY", [1] * 60),
        make_history("SPIKE", [1] * 30 + [10] + [1] * 29),
        make_history("DIP", [1] * 30 + [0.7] * 3 + [1] * 27),
        make_history("TOO RECENT", [1] * 57 + [1.3] * 3),
        make_history("DOWN", [1] * 24 + [0.8] * 36) * 2,
        make_history("UP AMID FAULTS", [1] * 34 + [0, 1, 1.25, 12.5] + [1.25] * 22),
    )
    breaks_df = estimates.detect_inventory_breaks(raw_df).orderBy("state_alpha")
    assert collect_rows(breaks_df, "state_alpha", "break_month", "shift_pct") == [
        ("DOWN", date(2017, 1, 1), pytest.approx(-0.2, abs=0.01)),
        ("UP AMID FAULTS", date(2018, 1, 1), pytest.approx(0.25, abs=0.01)),
    ]


@pytest.mark.parametrize(
    "job",
    [
        analyses.coverage_adjusted_yield,
        analyses.forecast_production,
        analyses.impute_suppressed_yield,
        analyses.cluster_peer_groups,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_disaggregation_preserves_quarterly_totals_and_beats_equal_split_threefold(
    spark, medium_dir
):
    months = analyses.disaggregate_quarters(spark, medium_dir).toPandas()
    quarters = months.groupby(
        ["state_alpha", pd.PeriodIndex(months.month_date, freq="Q")]
    )
    assert (
        (quarters.size() == 3).all()
        and (months.estimate_lb > 0).all()
        and "US" not in set(months.state_alpha)
    )
    assert np.allclose(
        quarters.estimate_lb.sum(), quarters.quarter_lb.first(), rtol=1e-12
    )
    equal_split_error = median_relative_error(months.quarter_lb / 3, months.actual_lb)
    assert (
        median_relative_error(months.estimate_lb, months.actual_lb)
        < equal_split_error / 3
    )


def test_disaggregation_is_unaffected_by_monthly_actuals_and_duplicate_rows(spark):
    def disaggregate(actuals, num_copies):
        quarters = [
            make_raw_row("OT", 2021, "JAN THRU MAR", 900),
            make_raw_row("OT", 2021, "APR THRU JUN", 0),
        ]
        raw_df = make_raw_df(
            spark,
            quarters * num_copies,
            make_monthly_rows("OT", 2021, actuals),
            make_monthly_rows("WI", 2021, [31, 28, 31]),
        )
        return estimates.split_quarters(raw_df).selectExpr(
            "month(month_date)", "estimate_lb", "actual_lb"
        )

    assert_same_rows(
        disaggregate([305, 285, 310], 1),
        [(1, 310.0, 305.0), (2, 280.0, 285.0), (3, 310.0, 310.0)],
    )
    assert_same_rows(
        disaggregate([9, -1, ...], 2),
        [(1, 310.0, 9.0), (2, 280.0, None), (3, 310.0, None)],
    )
