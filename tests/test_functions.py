import math
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from milkshed.functions.labels import (
    label_month,
    label_number,
    label_percent,
    label_quantity,
)
from milkshed.functions.measures import (
    is_outlier,
    modified_zscore,
    relative_change,
    safe_ratio,
    zscore,
)
from milkshed.functions.parsing import (
    is_year_text,
    month_serial,
    month_start,
    parse_number,
    period_to_month,
    period_to_quarter,
    serial_to_month,
)
from tests.messy_data import EDGE_CASE_VALUES
from tests.support import make_df, collect_rows


def evaluate(spark, column_fn, values, dtype="double"):
    df = make_df(spark, [(value,) for value in values], f"x {dtype}")
    return [result for (result,) in collect_rows(df.select(column_fn("x")))]


def number_by_grammar(text):
    cleaned = (text or "").replace(",", "").strip(" \t\n\v\f\r")
    is_numeric = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned
    )
    return float(cleaned) if is_numeric and math.isfinite(float(cleaned)) else None


def test_suppressed_values_become_null_and_zero_is_preserved(spark):
    texts = ["1,234,500", "(D)", "(NA)", "(Z)", "", "12d", "0"]
    assert evaluate(spark, parse_number, texts, "string") == [
        1234500,
        None,
        None,
        None,
        None,
        None,
        0,
    ]


def test_parse_number_accepts_exactly_finite_decimal_numbers(spark):
    rng = random.Random(1)
    # Fuzz with synthetic malformed numeric strings.
    fuzz_inputs = [
        "".join(rng.choices("0019,,.eE+- \tfdxp\x00", k=rng.randint(1, 6)))
        for _ in range(5000)
    ]
    texts = [*EDGE_CASE_VALUES, "9" * 400, *fuzz_inputs]
    assert evaluate(spark, parse_number, texts, "string") == list(
        map(number_by_grammar, texts)
    )


def test_period_labels_match_exactly(spark):
    labels = ["JAN", "DEC", "jan", "JAN ", "JAN,FEB", "", "APR THRU JUN", "YEAR", None]
    assert evaluate(spark, period_to_month, labels, "string") == [1, 12] + [None] * 7
    assert evaluate(spark, period_to_quarter, labels, "string") == [None] * 6 + [
        2,
        None,
        None,
    ]


def test_year_text_is_four_ascii_digits(spark):
    texts = ["2024", "0001", "2024\n", " 2024", "٢٠٢٤", "202"]
    assert evaluate(spark, is_year_text, texts, "string") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_month_serial_round_trip(spark):
    months = [date(1000, 1, 1), date(2023, 12, 1), date(2024, 1, 1), date(9999, 12, 1)]
    serials = evaluate(spark, month_serial, months, "date")
    assert serials[2] - serials[1] == 1
    assert evaluate(spark, serial_to_month, serials, "int") == months
    month_starts_df = make_df(spark, [(2024, 2), (2024, None)], "y int, m int").select(
        month_start("y", "m")
    )
    assert collect_rows(month_starts_df) == [(date(2024, 2, 1),), (None,)]


def test_ratios_are_null_for_zero_or_null_denominator(spark):
    pairs_df = make_df(
        spark, [(6.0, 4.0), (6.0, 0.0), (6.0, None), (None, 4.0)], "a double, b double"
    )
    ratios_df = pairs_df.select(safe_ratio("a", "b"), relative_change("a", "b"))
    assert collect_rows(ratios_df) == [
        (1.5, 0.5),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_zscores_are_null_for_zero_spread_and_outlier_threshold_is_inclusive(spark):
    cases = [
        (140.0, 100.0, 20.0),
        (60.0, 100.0, 20.0),
        (110.0, 100.0, 20.0),
        (140.0, 100.0, 0.0),
    ]
    score = zscore("x", "centre", "spread")
    scored_df = make_df(spark, cases, "x double, centre double, spread double").select(
        score, is_outlier(score), modified_zscore("x", "centre", "spread")
    )
    expected = [
        (2.0, True, 1.349),
        (-2.0, True, -1.349),
        (0.5, False, 0.33725),
        (None, None, None),
    ]
    assert collect_rows(scored_df) == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize(
    ("label", "cases"),
    [
        (
            label_number,
            {
                2.5: "3",
                -2.5: "-2",
                -0.2: "0",
                0.49999999999999994: "0",
                24810.0: "24,810",
            },
        ),
        (
            label_quantity,
            {2.5e9: "2.5B lb", 41200.0: "41,200 lb", 999999.5: "1,000,000 lb"},
        ),
        (
            label_quantity,
            {
                1.45e6: "1.4M lb",
                -1.25e6: "-1.3M lb",
                999.96e6: "1000.0M lb",
                5e15: "5000.0T lb",
            },
        ),
        (label_percent, {1e19: "+1000000000000000000000.0%", -0.0125: "-1.3%"}),
        (
            label_percent,
            {
                0.031: "+3.1%",
                0.0: "0.0%",
                -1e-9: "-0.0%",
                1e-9: "+0.0%",
                123.0: "+12300.0%",
            },
        ),
    ],
)
def test_labels(spark, label, cases):
    assert evaluate(spark, label, [*cases, None]) == [*cases.values(), "—"]


def test_month_label(spark):
    assert evaluate(spark, label_month, [date(2024, 1, 1), None], "date") == [
        "Jan 2024",
        "—",
    ]


@pytest.mark.parametrize("digits", [0, 1, 2, 3])
def test_percent_labels_round_the_exact_binary_value(spark, digits):
    fractions = [step / (200 * 10**digits) for step in range(1, 3000)]
    rounded = [
        Decimal(value * 100).quantize(Decimal(10) ** -digits, ROUND_HALF_UP)
        for value in fractions
    ]
    assert evaluate(spark, lambda x: label_percent(x, digits), fractions) == [
        f"+{value}%" for value in rounded
    ]


def test_integer_labels_round_half_toward_positive_infinity(spark):
    values = [step / 4 for step in range(-4100, 4100)]
    expected = [f"{math.floor(Fraction(value) + Fraction(1, 2)):,}" for value in values]
    assert evaluate(spark, label_number, values) == expected
