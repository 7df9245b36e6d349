"""Per-job tests of ties, nulls and boundary values, checked against hand-computed results instead of reference SQL."""

from datetime import date, datetime

import pytest

from milkshed.cli import JOBS
from milkshed.jobs.checks import VALIDATION_LAYER
from milkshed.plans.relations import INTERMEDIATE
from milkshed.schemas import INPUT_SCHEMAS
from milkshed.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    make_monthly_rows,
    make_raw_row,
    write_input,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given input rows. Omitted tables are empty."""

    def run_job(name, *args, **tables):
        for table in INPUT_SCHEMAS:
            write_input(tmp_path / "in", table, tables.get(table, []))
        return JOBS[name](spark, str(tmp_path / "in"), *args)

    return run_job


def seen(value, period="YEAR", year=2020, state="WI", county=None, day=None, **others):
    """Build a row of the bulk observations table. If given, `day` sets its load time in January 2021."""
    agg_level = "COUNTY" if county else "NATIONAL" if state == "US" else "STATE"
    defaults = {
        "source_desc": "SURVEY",
        "short_desc": "S",
        "agg_level_desc": agg_level,
        "county_code": county,
    }
    return make_raw_row(
        state,
        year,
        period,
        value,
        load_time=day and datetime(2021, 1, day),
        **defaults | others,
    )


def make_revision(revision_id, day, value, state="WI", period="JAN", series="yield"):
    timestamps = dict.fromkeys(("load_time", "received_at"), datetime(2021, 1, day))
    return make_raw_row(
        state, 2020, period, value, revision_id=revision_id, series=series, **timestamps
    )


def make_yield_rows(year, **values_by_state):
    """Build twelve monthly rows per state, each with that state's constant value."""
    return [
        row
        for state, value in values_by_state.items()
        for row in make_monthly_rows(state, year, [value] * 12)
    ]


def test_annual_rollup_uses_latest_values_and_counts_suppressed_months(run):
    monthly_rows = [
        seen(1, row["reference_period_desc"])
        for row in make_monthly_rows("WI", 2020, range(12))
    ]
    corrections = [
        seen(5, "JAN", day=1),
        seen(7, "JAN", day=1),
        seen(9, "FEB", day=1),
        seen("(D)", "FEB", day=2),
    ]
    edge_case_rows = [
        seen(99, "Jan"),
        seen(99, "MAR", source_desc="CENSUS"),
        seen("(D)", "JAN", 2021),
    ]
    assert_same_rows(
        run(
            "series_annual_rollup",
            observations=monthly_rows + corrections + edge_case_rows,
        ),
        [
            ("S", "STATE", "WI", None, 2020, 12, 11, True, 17.0, 17 / 11),
            ("S", "STATE", "WI", None, 2021, 1, 0, False, None, None),
        ],
    )


def test_baseline_index_uses_first_year_as_base_and_computes_change_across_gaps(run):
    rows = [seen(50, year=2015), seen(0, year=2017), seen(75, year=2018)]
    rows += [seen("(D)", year=2015, state="CA"), seen(8, year=2016, state="CA")]
    assert_same_rows(
        run("series_baseline_index", observations=rows).drop(
            "short_desc", "agg_level_desc", "county_code"
        ),
        [
            ("WI", 2015, 50.0, None, None, 2015, 100.0),
            ("WI", 2017, 0.0, 2015, -1.0, 2015, 0.0),
            ("WI", 2018, 75.0, 2017, None, 2015, 150.0),
            ("CA", 2015, None, None, None, 2015, None),
            ("CA", 2016, 8.0, 2015, None, 2015, None),
        ],
    )


def test_coverage_band_is_inclusive_and_zero_total_is_out_of_band(run):
    totals = {2015: 100, 2016: 90, 2017: 89, 2018: 0, 2019: "(D)"}
    values_by_year = {
        year: {"US": total, "WI": 80, "OT": 10, "CA": "(D)"}
        for year, total in totals.items()
    }
    rows = [
        seen(value, year=year, state=state)
        for year in totals
        for state, value in values_by_year[year].items()
    ]
    rate_rows = [seen(1, state=state, short_desc="LB / HEAD") for state in ("US", "WI")]
    assert_same_rows(
        run("series_coverage", observations=rows + rate_rows).select(
            "year", "state_cells", "coverage_ratio", "in_band"
        ),
        [
            (2015, 2, 0.9, True),
            (2016, 2, 1.0, True),
            (2017, 2, 90 / 89, False),
            (2018, 2, None, False),
        ],
    )


def test_tied_counties_share_rank_and_single_county_has_null_score(run):
    values = {"a": 1, "b": 1, "c": 1, "d": 5, "e": "(D)"}
    rows = [
        *[seen(value, county=county) for county, value in values.items()],
        seen(3, state="CA", county="z"),
    ]
    expected_ties = [(county, 1.0, 4, -0.5, None, 2, 0.0, False) for county in "abc"]
    assert_same_rows(
        run("county_peer_ranking", observations=rows).drop(
            "short_desc", "state_alpha", "year"
        ),
        [
            *expected_ties,
            ("d", 5.0, 4, 1.5, None, 1, 1.0, False),
            ("z", 3.0, 1, None, None, 1, 0.0, None),
        ],
    )


def test_county_reconciliation_keeps_rows_with_missing_value_or_state_total(run):
    rows = [
        seen(100),
        seen(90, county="a"),
        seen("(D)", county="b"),
        seen(5, state="CA", county="c"),
    ]
    rows += [seen(0, state="TX"), seen(5, state="TX", county="d")]
    assert_same_rows(
        run("county_reconciliation", observations=rows).drop(
            "short_desc", "state_alpha", "year"
        ),
        [
            ("a", 90.0, 100.0, 0.9, 0.9, True),
            ("b", None, 100.0, None, 0.9, True),
            ("c", 5.0, None, None, None, None),
            ("d", 5.0, 0.0, None, None, None),
        ],
    )


def test_series_gap_spans_year_boundary_and_is_unaffected_by_quarters_or_suppression(
    run,
):
    monthly_rows = make_monthly_rows(
        "WI", 2020, [*[...] * 8, 1, "(D)", ..., ..., ..., 1]
    )
    assert_same_rows(
        run(
            "check_series_gaps",
            raw_yield=[
                *monthly_rows,
                *monthly_rows,
                make_raw_row("WI", 2020, "OCT THRU DEC", 3),
            ],
        ),
        [("yield", "WI", date(2020, 11, 1), date(2021, 1, 1), 3)],
    )


def test_most_common_state_variant_breaks_ties_by_name_with_nulls_last(run):
    variants = [
        make_raw_row("WI", 2020, "JAN", 1, state_name=name, state_fips="55")
        for name in (None, "Wis", "WIS")
    ]
    later_variants = [row | {"year": 2023} for row in variants]
    result_df = run(
        "check_state_attributes",
        raw_yield=[*variants, make_raw_row("CA", 2020, "JAN", 1)],
        raw_herds=later_variants,
    )
    assert_same_rows(
        result_df,
        [
            ("WI", name, "55", 2, 2020, 2023, name == "WIS")
            for name in (None, "Wis", "WIS")
        ],
    )


def test_measure_identity_allows_exactly_one_percent_deviation(run):
    result_df = run(
        "check_measure_identity",
        raw_production=make_monthly_rows("WI", 2020, [1010, 1011, 0, 1, 5]),
        raw_yield=make_monthly_rows("WI", 2020, [100, 100, 0, 0, "(D)"]),
        raw_inventory=make_monthly_rows("WI", 2020, [10] * 5),
    )
    violations = [
        (date(2020, 2, 1), 1011.0, 100.0, 10.0, 1000.0),
        (date(2020, 4, 1), 1.0, 0.0, 10.0, 0.0),
    ]
    assert_same_rows(result_df.drop("state_alpha"), violations)


def test_value_text_audit_assigns_each_value_to_one_category(run):
    raw_values = [
        " 1,000 ",
        "0",
        "-3",
        " (D)",
        "(NA)",
        "(Z)",
        "(Z)",
        None,
        " \t",
        "(d)",
        "NaN",
        " 12f",
    ]
    result_df = run("value_text_audit", observations=map(seen, raw_values))
    assert_same_rows(result_df, [("S", "STATE", 12, 3, 1, 1, 2, 2, 3, "(d)")])


def test_snapshot_diff_compares_parsed_values_only_for_downloaded_years(run):
    records = [
        '2020,WI,JAN,"1,000"',
        "2020,WI,FEB,(NA)",
        "2020,WI,MAR,(D)",
        "2020,WI,MAY,(D)",
        "20x0,WI,JUN,1",
    ]
    body = "\n".join(
        ["year,state_alpha,reference_period_desc,Value", *records, "2020,,JUL,1"]
    )
    download = {"file_id": 1, "series": "yield", "body": body}
    stored_rows = make_monthly_rows(
        "WI", 2020, ["1000.0", "(D)", 3, 4]
    ) + make_monthly_rows("WI", 2019, [1])
    assert_same_rows(
        run("snapshot_diff", raw_yield=stored_rows, extract_files=[download]).drop(
            "series", "state_alpha", "year"
        ),
        [
            ("MAR", "revised", 3.0, None),
            ("APR", "removed", 4.0, None),
            ("MAY", "added", None, None),
        ],
    )


def test_quarantine_reports_first_failure_reason_and_stores_one_valid_row_per_cell(
    spark, run, tmp_path
):
    values_by_period = {
        "Jan": ["x"],
        "FEB": [None, "5"],
        "MAR": ["5", "(D)"],
        "APR": ["1000", "1,000"],
        "MAY": [" (Z)"],
    }
    rows = [
        make_raw_row("WI", 2020, period, value)
        for period, values in values_by_period.items()
        for value in values
    ]
    rows.append(make_raw_row("WI", 2020, "JUN", "x", unit_desc="TONS"))
    assert_same_rows(
        run("quarantine_raw_rows", str(tmp_path / "out"), raw_production=rows).drop(
            "series", "state_alpha", "year"
        ),
        [
            ("Jan", "x", "bad_period"),
            ("JUN", "x", "bad_unit"),
            ("FEB", None, "bad_value"),
            ("MAR", "5", "conflict"),
            ("MAR", "(D)", "conflict"),
            ("APR", "1000", "repeat"),
        ],
    )
    accepted_df = Warehouse(spark, str(tmp_path / "out")).scan_table(
        VALIDATION_LAYER, "accepted_rows"
    )
    expected = [("FEB", "5"), ("APR", "1,000"), ("MAY", " (Z)")]
    assert_same_rows(accepted_df.select("reference_period_desc", "value"), expected)


def test_ranking_restatement_classifies_all_four_change_types(run):
    stored_rows = make_yield_rows(2020, AA=40, BB=30, CC=20) + make_monthly_rows(
        "DD", 2020, [..., *[1] * 11]
    )
    stored_rows += make_monthly_rows("EE", 2020, [24, *["(D)"] * 11])
    revisions = [
        make_revision(1, 1, 200, "CC"),
        make_revision(2, 1, 1, "DD"),
        make_revision(3, 1, "(D)", "EE"),
    ]
    result_df = run("ranking_restatement", raw_yield=stored_rows, revisions=revisions)
    assert_same_rows(
        result_df.select(
            "state_alpha",
            "change",
            "old_yield_lb",
            "new_yield_lb",
            "old_rank",
            "new_rank",
        ),
        [
            ("BB", "displaced", 360.0, 360.0, 2, 3),
            ("CC", "revised", 240.0, 420.0, 3, 2),
            ("DD", "entered", None, 12.0, None, 4),
            ("EE", "left", 24.0, None, 4, None),
        ],
    )


def test_revision_history_adds_version_only_when_parsed_value_changes(run):
    feed = [
        (1, 1, 5),
        (2, 1, 1000),
        (2, 1, 1000),
        (3, 2, "1,000"),
        (4, 3, "(D)"),
        (5, 4, None),
        (6, 5, 1000),
    ]
    timestamps = {day: datetime(2021, 1, day) for day in (1, 3, 5)}
    result_df = run(
        "revision_history",
        revisions=[make_revision(*entry) for entry in reversed(feed)],
    )
    assert_same_rows(
        result_df.select(
            "version", "revision_id", "cell_value", "valid_from", "valid_to"
        ),
        [
            (1, 2, 1000.0, timestamps[1], timestamps[3]),
            (2, 4, None, timestamps[3], timestamps[5]),
            (3, 6, 1000.0, timestamps[5], None),
        ],
    )


def test_calendar_trends_fill_gaps_and_require_twelve_values_for_rolling_sum(run):
    result_df = run(
        "calendar_trends",
        raw_production=make_monthly_rows("WI", 2020, [0, ..., 4, *[1] * 9, 3, 3, 5])
        * 2,
    )
    assert_same_rows(
        result_df.filter("is_gap").select("month_date", "milk_production_lb"),
        [(date(2020, 2, 1), None)],
    )
    assert_same_rows(
        result_df.filter("year(month_date) = 2021").drop(
            "state_alpha", "is_gap", "milk_production_lb"
        ),
        [
            (date(2021, 1, 1), None, None),
            (date(2021, 2, 1), None, 19.0),
            (date(2021, 3, 1), 0.25, 20.0),
        ],
    )


def test_published_quarter_takes_precedence_over_monthly_sum_unless_suppressed(run):
    quarters = [
        (2020, "JAN THRU MAR", 10),
        (2020, "APR THRU JUN", "(D)"),
        (2021, "APR THRU JUN", 9),
    ]
    quarters.append((2022, "JAN THRU MAR", 20))
    rows = make_monthly_rows("WI", 2020, [1, 1, 1, 2, 2, 2, 3, 3, "(D)"]) + [
        make_raw_row("WI", *quarter) for quarter in quarters
    ]
    assert_same_rows(
        run("quarterly_production", raw_production=rows).drop("state_alpha"),
        [
            (2020, 1, 10.0, "published", None),
            (2020, 2, 6.0, "months", None),
            (2020, 3, None, "incomplete", None),
            (2021, 2, 9.0, "published", 0.5),
            (2022, 1, 20.0, "published", None),
        ],
    )


def test_states_are_scored_against_stored_prior_year_benchmark(spark, run, tmp_path):
    stats_schema = ", ".join(
        f"{name}_milk_per_cow_lb double" for name in ("mean", "stddev", "median", "mad")
    )
    benchmark_df = make_df(
        spark,
        [(2019, 24, 96.0, 12.0, 108.0, 0.0)],
        f"year int, n_states long, {stats_schema}",
    )
    Warehouse(spark, str(tmp_path / "out")).publish_table(
        benchmark_df, INTERMEDIATE, "peer_benchmark"
    )
    yield_rows = make_yield_rows(2020, WI=10, CA=9, US=9) + make_yield_rows(2021, WI=10)
    assert_same_rows(
        run(
            "score_against_prior_benchmark", str(tmp_path / "out"), raw_yield=yield_rows
        ).drop("state_name", "state_fips"),
        [
            ("WI", 2020, 2019, 120.0, 2.0, None, True, None),
            ("CA", 2020, 2019, 108.0, 1.0, None, False, None),
        ],
    )


def test_monthly_outliers_use_interpolated_medians_and_skip_months_with_zero_mad(run):
    values_by_state = {
        "AA": [1, 5],
        "BB": [2, 5],
        "CC": [3, 5],
        "DD": [100, 900],
        "EE": ["(D)", 5],
    }
    values_by_state |= dict.fromkeys(["US", "OT"], [900, 5])
    rows = [
        row
        for state, values in values_by_state.items()
        for row in make_monthly_rows(state, 2020, values)
    ]
    outlier = ("DD", date(2020, 1, 1), 100.0, 4, 2.5, 1.0, 0.6745 * 97.5)
    assert_same_rows(run("monthly_robust_outliers", raw_yield=rows), [outlier])


def test_unranked_year_resets_streak_and_prior_rank(run):
    peer_yields = dict.fromkeys(["AA", "BB", "CC", "DD", "EE"], 10)
    wi_yields = {
        2017: {"WI": 1},
        2018: {"WI": 20},
        2019: {},
        2020: {"WI": 1},
        2021: {"WI": 10},
    }
    result_df = run(
        "rank_mobility",
        raw_yield=[
            row
            for year in wi_yields
            for row in make_yield_rows(year, **peer_yields, **wi_yields[year])
        ],
    )
    assert_same_rows(
        result_df.filter("state_alpha = 'WI'").drop(
            "state_alpha", "per_cow_percentile"
        ),
        [
            (2017, 6, None, None, 6, 1),
            (2018, 1, 6, 5, 1, 2),
            (2020, 6, None, None, 1, 1),
            (2021, 1, 6, 5, 1, 0),
        ],
    )


def test_growth_decomposition_requires_consecutive_years_with_twelve_positive_months(
    run,
):
    production_rows = make_monthly_rows(
        "WI", 2018, [100] * 12 + [180] * 12 + [0] + [200] * 23
    )
    inventory_rows = make_monthly_rows("WI", 2018, [10] * 12 + [15] * 36)
    result_df = run(
        "growth_decomposition",
        raw_production=production_rows,
        raw_inventory=inventory_rows,
    )
    assert_same_rows(result_df, [("WI", 2019, 960.0, 600.0, 360.0)])


PRODUCER_ROWS = [
    make_raw_row(*cell)
    for cell in zip(
        ["CC", "BB", "AA", "ZZ", "OT"], [2020] * 5, ["JAN"] * 5, [90, 5, 5, 0, 50]
    )
]


def test_state_is_not_major_when_preceding_cumulative_share_is_exactly_95_percent(run):
    assert_same_rows(
        run("major_producers", raw_production=PRODUCER_ROWS * 2).drop(
            "year", "production_lb"
        ),
        [
            ("CC", 1, 0.9, 0.9, True),
            ("AA", 2, 0.05, 0.95, True),
            ("BB", 3, 0.05, 1.0, False),
        ],
    )


def test_gini_coefficient_is_zero_for_equal_production(run):
    equal_rows = [make_raw_row(state, 2021, "JAN", 7) for state in ("AA", "BB")]
    assert_same_rows(
        run("production_concentration", raw_production=PRODUCER_ROWS + equal_rows),
        [(2020, 3, 2, 0.9, 0.815, 340 / 600), (2021, 2, 2, 0.5, 0.5, 0.0)],
    )


def test_seasonal_factors_use_complete_years_and_apply_to_partial_years(run):
    rows = make_monthly_rows(
        "WI", 2018, [*[1] * 12, 13, *[1] * 11, 30, 0]
    ) + make_monthly_rows("CA", 2020, [5, "(D)"])
    assert_same_rows(
        run("seasonally_adjusted_yield", raw_yield=rows)
        .filter("year(month_date) = 2020")
        .drop("month_date"),
        [("WI", 30.0, 3.75, 8.0), ("WI", 0.0, 0.75, 0.0), ("CA", 5.0, None, None)],
    )


def test_herd_size_class_lower_bounds_are_inclusive(run):
    cows_by_state = {"AA": 99, "BB": 100, "CC": 499, "DD": 500}
    result_df = run(
        "yield_by_herd_size",
        raw_yield=make_yield_rows(2020, AA=1, BB=2, CC=3, DD=4, EE=5),
        raw_inventory=make_yield_rows(2020, **cows_by_state),
        raw_herds=[
            make_raw_row(state, 2020, "YEAR", herd_count)
            for state in cows_by_state
            for herd_count in (1, 2)
        ],
    )
    assert_same_rows(
        result_df.select(
            "size_class", "n_states", "median_milk_per_cow_lb", "mean_percentile"
        ),
        [
            ("small", 1, 12.0, 0.0),
            ("medium", 2, 30.0, 0.375),
            ("large", 1, 48.0, 0.75),
            ("unknown", 1, 60.0, 1.0),
        ],
    )


def test_revision_bias_counts_only_latest_revisions_of_numeric_cells(run):
    feed = [
        (1, 2, 110, "JAN"),
        (2, 1, 1, "JAN"),
        (3, 1, 70, "FEB"),
        (4, 1, "(D)", "MAR"),
        (5, 1, 5, "APR"),
    ]
    revisions = [
        make_revision(revision_id, day, value, period=period)
        for revision_id, day, value, period in feed
    ]
    result_df = run(
        "revision_bias",
        raw_yield=make_monthly_rows("WI", 2020, [100, 100, 100, "(D)"]),
        revisions=revisions,
    )
    assert_same_rows(result_df, [("yield", 2020, 3, 1, 1, 1, -0.1, 0.2)])


def test_census_comparison_requires_numeric_census_and_survey_values(run):
    census_rows = [
        seen(value, year=year, source_desc="CENSUS")
        for year, value in {2012: 0, 2017: 80, 2022: "(D)"}.items()
    ]
    survey_rows = [seen(100, year=year) for year in (2012, 2017, 2018, 2022)]
    result_df = run("census_comparison", observations=census_rows + survey_rows)
    comparison_df = result_df.select(
        "year", "census_value", "estimated_value", "error_pct"
    )
    assert_same_rows(
        comparison_df, [(2012, 0.0, 100.0, None), (2017, 80.0, 100.0, 0.25)]
    )
