"""Audits that detect raw data quality issues that would silently distort the marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lag,
    lit,
    when,
)

from milkshed.functions.parsing import (
    is_year_text,
    month_serial,
    parse_number,
    trim_ascii,
)
from milkshed.operators.checks import check_accepted_values, check_unique_key
from milkshed.operators.groups import Grouping, Groups
from milkshed.operators.joins import materialize_lookup, join_null_safe, union_by_name
from milkshed.operators.panel import pack_months, unpack_months
from milkshed.plans.staging import (
    MONTH_DATE_EXPR,
    aggregate_monthly_values,
    stage_series,
    union_series,
)
from milkshed.schemas import CELL_KEY, PERIOD_COLUMN, RAW_COLUMNS, STATE
from milkshed.series import (
    ALL_SERIES,
    MONTHLY_SERIES,
    MONTHS,
    QUARTERS,
    SUPPRESSION_CODES,
    ANNUAL_PERIOD,
    Series,
)
from milkshed.sources.folders import materialize

RawTables = Mapping[Series, DataFrame]


def validate_rows(raw_tables: RawTables) -> DataFrame:
    """Return every raw row with its first rejection ``reason``, or null for the row retained for its ``CELL_KEY``.

    Row-level checks produce ``bad_period``, ``bad_unit`` or ``bad_value``. If a key's valid rows have
    different values, all are marked ``conflict``; if they agree, all but one are marked ``repeat``.
    """
    raw_df = union_series(raw_tables)
    # Nearly all keys are unique, so their rows can skip both the comparison and the shuffle.
    duplicate_keys_df = materialize_lookup(
        check_unique_key(*CELL_KEY).offenders(raw_df)
    )
    unique_df, duplicates_df = (
        _with_validation_error(join_null_safe(raw_df, duplicate_keys_df, CELL_KEY, how))
        for how in ("left_anti", "left_semi")
    )
    flagged_df = materialize(
        Grouping.from_counts(duplicate_keys_df, CELL_KEY).apply(
            duplicates_df, _flag_duplicates_and_conflicts
        )
    )
    return unique_df.unionByName(flagged_df).selectExpr(
        "series", *RAW_COLUMNS, "fault AS reason"
    )


def _flag_duplicates_and_conflicts(rows: DataFrame, cells: Groups) -> DataFrame:
    # Keep the row with the smallest value string; the other columns are tiebreakers for determinism.
    order_cols = [
        "value",
        *[name for name in RAW_COLUMNS if name not in (*CELL_KEY, "value")],
    ]
    ordered_df = cells.with_totals_before(
        rows, {"sound_before": isnull("fault").cast("int")}, order_cols
    )
    # Parsed numbers are always finite, so infinity is a safe sentinel for suppressed values.
    comparable_value = expr("IF(fault IS NULL, coalesce(number, double('inf')), NULL)")
    min_max_df = cells.with_aggregates(
        ordered_df,
        {"lowest": F.min(comparable_value), "highest": F.max(comparable_value)},
    )
    reason_sql = "CASE WHEN lowest < highest THEN 'conflict' WHEN sound_before > 0 THEN 'repeat' END"
    return min_max_df.withColumn(
        "fault", expr(f"coalesce(fault, {reason_sql})")
    ).select(*rows.columns)


def _with_validation_error(rows: DataFrame) -> DataFrame:
    series_name = col("series")
    period = coalesce(PERIOD_COLUMN, lit(""))
    is_monthly = series_name.isin(*[series.name for series in MONTHLY_SERIES])
    is_valid_period = when(is_monthly, period.isin(*MONTHS, *QUARTERS)).otherwise(
        period == ANNUAL_PERIOD
    )
    expected_unit = coalesce(
        *[when(series_name == series.name, series.unit) for series in ALL_SERIES]
    )
    is_suppressed = coalesce(trim_ascii("value"), lit("")).isin(
        *SUPPRESSION_CODES.values()
    )
    validation_error = (
        when(~is_valid_period, "bad_period")
        .when(col("unit_desc") != expected_unit, "bad_unit")
        .when(isnull("number") & ~is_suppressed, "bad_value")
    )
    return rows.withColumn("number", parse_number("value")).withColumn(
        "fault", validation_error
    )


def find_unexpected_units(raw_tables: RawTables) -> DataFrame:
    """Return each unexpected unit in each staged series, with the number of affected rows and states."""

    def find_unit_violations(series: Series) -> DataFrame:
        check = check_accepted_values(
            "unit_desc", [series.unit], ["count(DISTINCT state_alpha) AS state_count"]
        )
        return check.offenders(stage_series(raw_tables[series], series))

    return union_series({series: find_unit_violations(series) for series in raw_tables})


def find_series_gaps(raw_tables: RawTables) -> DataFrame:
    """Return each run of missing months between two reported months, per series and state."""
    series_keys = ["series", "state_alpha"]
    staged_df = union_series(
        {series: stage_series(df, series) for series, df in raw_tables.items()}
    )
    packed_df = pack_months(staged_df, [*series_keys, "year"], {})
    monthly_df = unpack_months(
        packed_df.withColumn("bits", col("reported")), []
    ).selectExpr(
        *series_keys,
        MONTH_DATE_EXPR,
        "getbit(bits, month_num - 1) = 0 AS starts_run",
        "getbit(bits, month_num + 1) = 0 AS ends_run",
    )
    # Only the endpoints of each year's consecutive runs can border a gap, and the calendar bounds their count.
    previous_month = lag("month_date").over(
        Window.partitionBy(*series_keys).orderBy("month_date")
    )
    run_starts_df = (
        monthly_df.filter("starts_run OR ends_run")
        .withColumn("previous", previous_month)
        .filter("starts_run")
    )
    gaps_df = run_starts_df.select(
        *series_keys,
        add_months("previous", 1).alias("gap_start"),
        add_months("month_date", -1).alias("gap_end"),
        (month_serial("month_date") - month_serial("previous") - 1).alias(
            "months_missing"
        ),
    )
    return gaps_df.filter("months_missing > 0")


def find_state_variants(raw_tables: RawTables) -> DataFrame:
    """Return the name and FIPS code variants of states that have several, marking the most frequent ``is_usual``."""
    aggs = [
        count("*").alias("row_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    ]
    variants_df = union_by_name(raw_tables.values()).groupBy(*STATE).agg(*aggs)
    sort_key = expr(
        "struct(-row_count, isnull(state_name), state_name, isnull(state_fips), state_fips)"
    )
    states_df = variants_df.groupBy("state_alpha").agg(
        count("*").alias("variants"), F.min(sort_key).alias("usual")
    )
    ambiguous_df = join_null_safe(
        variants_df, states_df.filter("variants > 1"), ["state_alpha"]
    )
    return ambiguous_df.select(
        *variants_df.columns, (sort_key == col("usual")).alias("is_usual")
    )


def find_identity_violations(
    raw_tables: RawTables, tolerance_percent: float = 1.0
) -> DataFrame:
    """Return state-months where production differs from yield times cow count by more than the tolerance."""
    monthly_df = aggregate_monthly_values(raw_tables).selectExpr(
        "*", "milk_per_cow_lb * milk_cow_head AS implied_production_lb"
    )
    implied = col("implied_production_lb")
    return monthly_df.filter(
        100 * F.abs(col("milk_production_lb") - implied)
        > tolerance_percent * F.abs(implied)
    )


def diff_snapshot(snapshot_df: DataFrame, raw_tables: RawTables) -> DataFrame:
    """Return the cells that a new snapshot adds, removes or revises, within the series and years it covers."""

    def prepare_diff_side(rows: DataFrame, side: str) -> DataFrame:
        keyed_df = rows.filter(f"state_alpha <> '' AND {PERIOD_COLUMN} <> ''")
        return keyed_df.select(
            *CELL_KEY,
            parse_number("value").alias(f"{side}_value"),
            lit(True).alias(f"in_{side}"),
        )

    parsed_df = snapshot_df.withColumn(
        "year", when(is_year_text("year"), col("year").try_cast("int"))
    )
    new_df = prepare_diff_side(
        materialize(parsed_df.select(*CELL_KEY, "value")).filter("year IS NOT NULL"),
        "new",
    )
    # Safe to broadcast: four series times four-digit years is at most 40,000 rows.
    series_years_df = broadcast(new_df.select("series", "year").distinct())
    old_df = prepare_diff_side(
        union_series(raw_tables).join(series_years_df, ["series", "year"], "left_semi"),
        "old",
    )

    aggs = [
        F.max(name).alias(name)
        for name in ("old_value", "new_value", "in_old", "in_new")
    ]
    change_type_sql = """CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
        WHEN old_value IS DISTINCT FROM new_value THEN 'revised' END"""
    diff_df = union_by_name([old_df, new_df]).groupBy(*CELL_KEY).agg(*aggs)
    return diff_df.selectExpr(
        *CELL_KEY, f"{change_type_sql} AS change", "old_value", "new_value"
    ).filter("change IS NOT NULL")
