"""Ratios, relative changes and outlier scores. None of them raises on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from milkshed.functions import ColumnOrName, as_column

# Conventional thresholds for the two scores. MAD_CONSTANT is the upper quartile of the standard normal
# distribution, which scales the modified z-score to match the standard one (Iglewicz and Hoaglin, 1993).
ZSCORE_THRESHOLD = 2.0
MODIFIED_ZSCORE_THRESHOLD = 3.5
MAD_CONSTANT = 0.6745
# Depending on row order, floating-point error can push a score that equals a threshold slightly below it.
SCORE_TOLERANCE = 1e-10


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if the denominator is zero or null."""
    return try_divide(numerator, denominator)


def relative_change(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Return the change as a fraction of the prior value, so 0.05 means five percent."""
    return safe_ratio(as_column(current) - as_column(prior), prior)


def zscore(value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName) -> Column:
    """Return the number of standard deviations from the mean, or null if ``stddev`` is not positive."""
    stddev = as_column(stddev)
    return when(stddev > 0, safe_ratio(as_column(value) - as_column(mean), stddev))


def modified_zscore(
    value: ColumnOrName,
    median: ColumnOrName,
    mad: ColumnOrName,
    mad_constant: float = MAD_CONSTANT,
) -> Column:
    """Return a z-score based on the median and median absolute deviation (MAD), which are robust to outliers."""
    mad = as_column(mad)
    return when(
        mad > 0, safe_ratio(mad_constant * (as_column(value) - as_column(median)), mad)
    )


def is_outlier(score: ColumnOrName, threshold: float = ZSCORE_THRESHOLD) -> Column:
    """Return whether the absolute score is at or above the threshold, or null if the score is null."""
    return F.abs(score) >= threshold - SCORE_TOLERANCE
