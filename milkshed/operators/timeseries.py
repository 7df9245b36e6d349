"""Robust monthly time series models, fitted for all entities at once with window functions.

Inputs have an entity, a sequential month index and a value, with at most one row per entity and month, so
window size is bounded by the number of months. Inputs already partitioned by entity are not reshuffled.
Medians make the fits robust to data entry errors and rebased series.
"""

from pyspark.sql import DataFrame

# Scale factor from median absolute deviation to standard deviation for a normal distribution.
MAD_TO_STDDEV = 1.4826


def fit_trend_and_season(
    df: DataFrame, entity_col: str, month_col: str, value_col: str
) -> DataFrame:
    """Add ``shape`` (the entity's linear trend plus seasonality) and ``level`` (the value minus ``shape``).

    Rows with a null value do not affect the fit but still get a ``shape``, which is how months are predicted.
    The slope is the median per-month change between the same calendar month in successive years.
    """
    calendar_month_partition = f"PARTITION BY {entity_col}, {month_col} % 12"
    observation_sql = (
        f"IF({value_col} IS NOT NULL, struct({month_col}, {value_col}), NULL)"
    )
    slope_sql = (
        f"({value_col} - _earlier.{value_col}) / ({month_col} - _earlier.{month_col})"
    )
    return (
        df.selectExpr(
            "*",
            f"lag({observation_sql}) IGNORE NULLS OVER ({calendar_month_partition} ORDER BY {month_col}) AS _earlier",
        )
        .selectExpr(
            "*",
            f"coalesce(median({slope_sql}) OVER (PARTITION BY {entity_col}), 0) * {month_col} AS _trend",
        )
        .selectExpr("*", f"{value_col} - _trend AS _flat")
        .selectExpr(
            "*",
            f"_flat - avg(_flat) OVER (PARTITION BY {entity_col}, {month_col} div 12) AS _swing",
        )
        .selectExpr(
            "*",
            f"coalesce(median(_swing) OVER ({calendar_month_partition}), 0) AS _season",
        )
        .selectExpr(
            *df.columns, "_trend + _season AS shape", "_flat - _season AS level"
        )
    )


def detect_level_shifts(
    df: DataFrame,
    entity_col: str,
    month_col: str,
    value_col: str,
    window_size: int,
    min_shift: float,
    min_score: float,
) -> DataFrame:
    """Return the rows where a sustained level shift starts, with ``before``, ``after`` and ``score``.

    The two levels are the medians of ``window_size`` rows on each side, extrapolated along the entity's
    median drift to the month of the shift. They must differ by at least ``min_shift`` and by at least
    ``min_score`` times the entity's noise. At most one outlier is allowed on each side, so spikes and
    short dips are ignored, while a single bad value does not mask a real shift.
    """
    ordered_window = f"OVER (PARTITION BY {entity_col} ORDER BY {month_col})"
    threshold_sql = f"greatest({min_shift}D, {min_score}D * _noise)"
    past_sql, future_sql = (
        f"array({', '.join(f'lead(_flat, {offset}) {ordered_window}' for offset in offsets)})"
        for offsets in (range(-window_size, 0), range(window_size))
    )
    shifts_df = (
        _with_drift_and_noise(df, entity_col, month_col, value_col)
        .selectExpr("*", f"{past_sql} AS _past", f"{future_sql} AS _future")
        .filter(
            f"abs(_jump) >= {threshold_sql} AND _past[0] IS NOT NULL AND _future[{window_size - 1}] IS NOT NULL"
        )
        .selectExpr(
            "*",
            f"{_median_sql('_past', window_size)} AS _old",
            f"{_median_sql('_future', window_size)} AS _new",
        )
        .selectExpr("*", "abs(_new - _old) AS _size")
        .filter(f"_size >= {threshold_sql} AND abs(_flat - _new) < _size / 2")
        .filter(
            f"{_is_stable_level_sql('_past', '_old')} AND {_is_stable_level_sql('_future', '_new')}"
        )
    )
    # A nearby outlier can cause the same shift to be detected twice; keep the first detection.
    detections_df = shifts_df.selectExpr(
        "*", f"_row - lag(_row) {ordered_window} AS _rows_since"
    )
    return detections_df.filter(
        f"_rows_since IS NULL OR _rows_since > {window_size // 2}"
    ).selectExpr(
        *df.columns,
        f"_old + _drift * {month_col} AS before",
        f"_new + _drift * {month_col} AS after",
        "try_divide(_size, _noise) AS score",
    )


def _median_sql(array_col: str, length: int) -> str:
    return f"(sort_array({array_col})[{(length - 1) // 2}] + sort_array({array_col})[{length // 2}]) / 2"


def _is_stable_level_sql(array_col: str, level_col: str) -> str:
    """Build a SQL predicate that at most one element deviates from the level by half the shift's ``_size`` or more."""
    return f"size(filter({array_col}, other -> abs(other - {level_col}) >= _size / 2)) <= 1"


def _with_drift_and_noise(
    df: DataFrame, entity_col: str, month_col: str, value_col: str
) -> DataFrame:
    """Add the monthly ``_drift``, the detrended value (``_flat``) and step (``_jump``), and the step's ``_noise``."""
    ordered_window = f"OVER (PARTITION BY {entity_col} ORDER BY {month_col})"
    entity_window = f"OVER (PARTITION BY {entity_col})"
    # Noise accumulates like a random walk, so scale it by the square root of the gap.
    noise_sql = f"{MAD_TO_STDDEV}D * median(abs(_jump) / sqrt(_gap)) {entity_window} * sqrt(_gap)"
    return (
        df.selectExpr(
            "*",
            f"{value_col} - lag({value_col}) {ordered_window} AS _step",
            f"{month_col} - lag({month_col}) {ordered_window} AS _gap",
            f"row_number() {ordered_window} AS _row",
        )
        .selectExpr("*", f"median(_step / _gap) {entity_window} AS _drift")
        .selectExpr(
            "*",
            "_step - _drift * _gap AS _jump",
            f"{value_col} - _drift * {month_col} AS _flat",
        )
        .selectExpr("*", f"{noise_sql} AS _noise")
    )
