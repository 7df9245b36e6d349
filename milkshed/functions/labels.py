"""Display formatting for reports. Rounding matches the browser's so that tables agree with charts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    format_number,
    lit,
    monthname,
    replace,
    rint,
    when,
    year,
)

from milkshed.functions import ColumnOrName, as_column

# Placeholder shown for nulls, and the suffix for each order of magnitude.
MISSING_PLACEHOLDER = "—"
MAGNITUDES = ((1e12, "T"), (1e9, "B"), (1e6, "M"))


def label_number(value: ColumnOrName) -> Column:
    """Format as an integer with thousands separators, such as ``24,810``. Ties round toward positive infinity."""
    return _or_missing(_format_integer(as_column(value)))


def label_quantity(value: ColumnOrName, unit: str = "lb") -> Column:
    """Format a quantity with its unit, abbreviating from one million up: ``41,200 lb``, ``2.5B lb``."""
    value = as_column(value)
    abs_value = F.abs(value)
    divisor = coalesce(
        *[when(abs_value >= threshold, threshold) for threshold, _ in MAGNITUDES]
    )
    suffix = coalesce(
        *[when(abs_value >= threshold, symbol) for threshold, symbol in MAGNITUDES]
    )
    abbreviated = concat(
        when(value < 0, "-").otherwise(""),
        _format_fixed_point(abs_value / divisor, 1),
        suffix,
    )
    return _or_missing(
        concat(coalesce(abbreviated, _format_integer(value)), lit(f" {unit}"))
    )


def label_percent(value: ColumnOrName, digits: int = 1) -> Column:
    """Format a fraction as a percentage, such as ``+3.1%``. The sign comes from the unrounded value."""
    percent = as_column(value) * 100.0
    sign = when(percent > 0, "+").when(percent < 0, "-").otherwise("")
    return _or_missing(
        concat(sign, _format_fixed_point(F.abs(percent), digits), lit("%"))
    )


def label_month(date: ColumnOrName) -> Column:
    """Format a date as an English month abbreviation and year, such as ``Jan 2024``."""
    return _or_missing(concat(monthname(date), lit(" "), year(date)))


def _or_missing(text: Column) -> Column:
    return coalesce(text, lit(MISSING_PLACEHOLDER))


def _format_integer(value: Column) -> Column:
    rounded_half_even = rint(value)
    return format_number(
        rounded_half_even + (value - rounded_half_even == 0.5).cast("double"), 0
    )


def _format_fixed_point(abs_value: Column, digits: int) -> Column:
    """Format a non-negative double to ``digits`` decimal places, rounding its exact binary value.

    Spark rounds the shortest decimal representation, so it rounds 1.45 to 1.5 even though that
    double is slightly below 1.45. This function computes the exact floating-point error from scaling
    the fraction (Dekker, 1971) and uses its sign to resolve apparent ties.
    """
    if not 0 <= digits <= 6:
        raise ValueError(f"digits must be from 0 to 6, not {digits}")
    scale = 10.0**digits
    nearest_int = rint(abs_value)
    fraction = abs_value - nearest_int
    # The high-order bits of the fraction fit in a float, so both partial products below are exact.
    fraction_high = fraction.cast("float").cast("double")
    scaled = fraction * scale
    error = (fraction_high * scale - scaled) + (fraction - fraction_high) * scale
    scaled_floor = floor(scaled)
    scaled_rounded = scaled_floor + (scaled - (scaled_floor + 0.5) >= -error).cast(
        "bigint"
    )

    # Keep this outside conditional branches so that Spark evaluates the common subexpressions above only once.
    text = (
        nearest_int.try_cast("bigint")
        + scaled_rounded.cast("int") * lit(Decimal(10) ** -digits)
    ).cast("string")
    overflow_fallback = replace(format_number(abs_value, digits), lit(","))
    return coalesce(text, overflow_fallback)
