"""Tests for the generic operators, using non-dairy data."""

import pytest

from milkshed.operators.checks import (
    QueryCheck,
    check_accepted_values,
    check_not_null,
    check_range,
    check_relationship,
    check_unique,
    check_unique_key,
    check_volume,
    quality_report,
)
from milkshed.operators.extracts import (
    union_extracts,
    normalize_columns,
    profile_extract,
    select_series,
)
from milkshed.operators.filters import filter_scope, flag_rollup_rows
from milkshed.operators.latest import (
    latest_observation,
    latest_period,
    latest_period_rows,
)
from milkshed.operators.panel import (
    align_series,
    get_distinct_entities,
    enrich_ratio,
    build_key_spine,
    period_completeness_aggs,
    pivot_series,
    rollup_period,
)
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.fixture
def sales(spark):
    rows = [("b", 1, 5.0), ("a", 1, 1.0), ("a", 1, 3.0), ("a", 2, None), ("b", 3, None)]
    return make_df(
        spark,
        [*rows, (None, 2, 11.0), (None, 2, 0.0)],
        "shop string, week int, amount double",
    )


def test_filter_scope_selects_total_parts_or_members(spark):
    areas_df = make_df(
        spark,
        [("ALL", 9), ("REST", 2), ("north", 7), ("south", None)],
        "area string, n int",
    )
    flagged_df = flag_rollup_rows(areas_df, "area", total="ALL", other="REST")
    assert collect_rows(filter_scope(flagged_df, "total"), "area") == [("ALL",)]
    assert collect_rows(filter_scope(flagged_df, "parts", "n"), "area") == [
        ("REST",),
        ("north",),
    ]
    assert collect_rows(filter_scope(flagged_df, "members"), "area") == [
        ("north",),
        ("south",),
    ]


@pytest.mark.parametrize("copies", [2, 30], ids=["ordinary", "crowded"])
def test_align_series_keeps_all_periods_and_fans_out_duplicate_keys(
    spark, tiny_tasks, copies
):
    shared_schema = "shop string, week int, sign string"
    sold_df = make_df(
        spark,
        [("a", 1, "A", 10)] * copies + [("a", 2, "A", None)],
        f"{shared_schema}, sold int",
    )
    stock_df = make_df(
        spark, [("a", 1, None, 7), ("b", 4, "B", 8)], f"{shared_schema}, stock int"
    )
    expected = [("a", 1, "A", 10, 7), ("a", 1, None, 10, 7)] * copies
    expected += [("a", 2, "A", None, None), ("b", 4, "B", None, 8)]
    assert_same_rows(
        align_series([sold_df, stock_df], ["shop", "week"], ["sign"]), expected
    )
    assert_same_rows(
        build_key_spine([sold_df, stock_df], ["shop", "week"]),
        [("a", 1), ("a", 2), ("b", 4)],
    )


@pytest.mark.parametrize("copies", [2, 30], ids=["ordinary", "crowded"])
def test_enrich_ratio_keeps_unmatched_left_rows(spark, tiny_tasks, copies):
    staff_df = make_df(
        spark, [("a", 4.0), ("b", 0.0), ("c", 2.0)], "shop string, staff double"
    )
    sold_df = make_df(
        spark,
        [("a", 10.0)] * copies + [("b", 5.0), ("d", 1.0)],
        "shop string, sold double",
    )
    expected = [("a", 4.0, 10.0, 2.5)] * copies + [
        ("b", 0.0, 5.0, None),
        ("c", 2.0, None, None),
    ]
    assert_same_rows(
        enrich_ratio(staff_df, sold_df, ["shop"], "sold", "staff", "per_head"), expected
    )


def test_rollup_ignores_nulls_but_counts_their_rows(sales):
    rollup_df = rollup_period(
        sales,
        ["shop"],
        {"sum": "amount"},
        {"mean": "amount"},
        period_completeness_aggs("n", "full", 3),
    )
    assert_same_rows(
        rollup_df,
        [
            ("a", 4.0, 2.0, 3, True),
            ("b", 5.0, 5.0, 2, False),
            (None, 11.0, 5.5, 2, False),
        ],
    )


def test_pivot_and_distinct_entities_are_sorted(sales):
    pivoted_df = pivot_series(
        sales, "week", "shop", "amount", {"first": "a", "closed": "z"}
    )
    assert collect_rows(pivoted_df) == [(1, 3.0, None), (2, None, None)]
    assert collect_rows(get_distinct_entities(sales, "shop")) == [
        (None,),
        ("a",),
        ("b",),
    ]


def test_latest_period_is_global_across_entities(sales):
    assert collect_rows(latest_period(sales, "week")) == [(3,)]
    assert_same_rows(
        latest_period_rows(sales, "week", "amount"),
        [("a", 2, None), (None, 2, 11.0), (None, 2, 0.0)],
    )
    assert latest_period_rows(sales.limit(0), "week").isEmpty()


def test_latest_observation_takes_all_values_from_one_row(sales):
    expected = [("a", 2, None), ("b", 3, None), (None, 2, 11.0)]
    assert_same_rows(latest_observation(sales, ["shop"], ["week", "amount"]), expected)
    assert collect_rows(latest_observation(sales, [], ["week", "shop"])) == [(3, "b")]
    assert latest_observation(sales.filter("week > 9"), [], ["week"]).isEmpty()


def test_checks_return_violations_and_report_counts_failures(spark, sales):
    known_shops_df = make_df(spark, [("b",), ("b",), (None,)], "code string")
    cases = [
        (check_unique("shop"), [("a", 3), ("b", 2)], 2),
        (check_unique_key("shop", "week"), [("a", 1, 2), (None, 2, 2)], 2),
        (check_not_null("week"), [], 0),
        (check_not_null("amount"), [("a", 2, None), ("b", 3, None)], 2),
        (check_range("amount", 1, 5), [(None, 2, 11.0), (None, 2, 0.0)], 2),
        (
            check_range("week", 2, 2, where="shop = 'b'"),
            [("b", 1, 5.0), ("b", 3, None)],
            2,
        ),
        (check_accepted_values("shop", ["b"]), [("a", 3)], 1),
        (check_relationship("shop", known_shops_df, "code"), [("a", 3)], 3),
        (
            QueryCheck("shop's last week", lambda df: df.filter("week = 3")),
            [("b", 3, None)],
            1,
        ),
    ]
    for check, expected_violations, _ in cases:
        assert_same_rows(check.offenders(sales), expected_violations)

    suite = [check for check, _, _ in cases]
    expected_report = [
        (check.name, failures, "fail" if failures else "pass")
        for check, _, failures in cases
    ]
    assert_same_rows(quality_report(sales, suite), expected_report)
    assert_same_rows(
        quality_report(sales.limit(0), suite),
        [(check.name, 0, "pass") for check in suite],
    )


def test_volume_cap_applies_to_each_count_column(spark):
    expected_feeds_df = make_df(
        spark, [("absent",), ("full",), ("over",)], "feed string"
    )
    counts_df = make_df(
        spark,
        [("full", 5, 5), ("over", 0, 6), ("unasked", 9, 9)],
        "feed string, a bigint, b bigint",
    )
    violations_df = check_volume(expected_feeds_df, counts_df, ["feed"], cap=5)
    assert_same_rows(
        violations_df, [("absent", 0, 0, "empty"), ("over", 0, 6, "over_cap")]
    )


def test_first_matching_alias_takes_precedence_even_when_null(spark):
    aliases = {"code": ("long_code", "code")}
    both_aliases_df = make_df(
        spark, [(None, "07", "x")], "long_code string, code string, extra string"
    )
    short_alias_df = make_df(spark, [("n", "08")] * 2, "note string, code string")
    assert collect_rows(
        normalize_columns(both_aliases_df, ["code", "note"], aliases)
    ) == [(None, "")]
    assert collect_rows(
        union_extracts([both_aliases_df, short_alias_df], ["code", "note"], aliases)
    ) == [(None, ""), ("08", "n"), ("08", "n")]


def test_select_and_profile_series(spark):
    rows = [
        ("EGGS", None, 2014, "STATE", "IA"),
        ("EGGS", None, 2015, "STATE", "IA"),
        ("EGGS", "BROWN", 2018, "NATIONAL", "US"),
        ("EGGS", "BROWN", 2018, "COUNTY", "OH"),
        ("WOOL", None, 2018, "STATE", "TX"),
    ]
    source_df = make_df(
        spark,
        rows,
        "label string, kind string, year int, agg_level_desc string, state string",
    )
    eggs_df = select_series(
        source_df, {"label": "EGGS", "kind": None}, 2015, ["STATE", "NATIONAL"]
    )
    profile_df = profile_extract(
        eggs_df, "label", eggs_df.select("label", "state").distinct(), {"kinds": "kind"}
    )
    assert collect_rows(profile_df) == [("EGGS", 2, 2015, 2018, 2, 2, ["BROWN"])]
