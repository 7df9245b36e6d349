"""Column expressions that parse numbers and periods from source strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    expr,
    find_in_set,
    lit,
    make_date,
    nullifzero,
    rlike,
)

from milkshed.functions import ColumnOrName, as_column
from milkshed.series import MONTHS, QUARTERS

ASCII_WHITE_SPACE = " \t\n\v\f\r"

# Spark's cast also accepts "12f", "0x1p3" and "NaN". Rejecting strings that match this pattern
# restricts it to decimal numbers with optional surrounding whitespace.
_NON_NUMERIC_PATTERN = r"[^0-9,.eE+\- \t\n\x0B\f\r]"


def parse_number(value: str) -> Column:
    """Parse a string column as a finite decimal number, ignoring commas and surrounding ASCII whitespace.

    Any other value, such as a suppression code or a footnoted figure, returns null rather than zero.
    """
    return expr(number_sql(value))


def number_sql(value: str) -> str:
    """Return the SQL expression for ``parse_number``, for use in stored views."""
    cast_sql = f"try_cast(IF(`{value}` RLIKE r'{_NON_NUMERIC_PATTERN}', NULL, replace(`{value}`, ',')) AS double)"
    # An overflow such as 1e999 becomes NaN when multiplied by zero. Unlike a conditional, this parses only once.
    return f"nanvl({cast_sql} + {cast_sql} * 0D, double(NULL))"


def trim_ascii(value: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(value, lit(ASCII_WHITE_SPACE))


def is_year_text(value: ColumnOrName) -> Column:
    """Return whether the string is exactly four ASCII digits."""
    return rlike(value, lit(r"\A[0-9]{4}\z"))


def period_to_month(period: str) -> Column:
    """Map exact matches of ``JAN`` to ``DEC`` to months 1 to 12, and any other value to null."""
    return expr(month_sql(period))


def month_sql(period: str) -> str:
    """Return the SQL expression for ``period_to_month``, for use in stored views."""
    return f"nullifzero(find_in_set(`{period}`, '{','.join(MONTHS)}'))"


def period_to_quarter(period: ColumnOrName) -> Column:
    """Map exact matches of ``JAN THRU MAR`` to ``OCT THRU DEC`` to quarters 1 to 4, and any other value to null."""
    return nullifzero(find_in_set(period, lit(",".join(QUARTERS))))


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month, or null if the month is null."""
    return make_date(year, month, lit(1))


def month_serial(date: ColumnOrName) -> Column:
    """Convert a date to a sequential month index, in which consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def serial_to_month(serial: ColumnOrName) -> Column:
    """Convert a month index to the first day of that month; the inverse of ``month_serial``."""
    serial = as_column(serial)
    return month_start((serial / 12).cast("int"), serial % 12 + 1)
