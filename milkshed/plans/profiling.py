"""Data profiling for the bulk source: coverage, duplicates and value quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    when,
    xxhash64,
)

from milkshed.functions.parsing import parse_number, trim_ascii
from milkshed.operators.extracts import profile_extract
from milkshed.operators.groups import aggregate_small_groups
from milkshed.plans.observations import AREA_COLUMNS, SOURCE_CELL_KEY
from milkshed.schemas import PERIOD_COLUMN
from milkshed.series import SUPPRESSION_CODES

# 2^14 registers: a HyperLogLog sketch of a few kilobytes with a standard error of 0.8%.
SKETCH_BITS = 14


def get_series_states(observations_df: DataFrame) -> DataFrame:
    """Return the distinct series and state pairs."""
    return observations_df.select("short_desc", "state_alpha").distinct()


def series_profile(observations_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Profile each series: row count, years, state count (from ``get_series_states``), periods and units."""
    return profile_extract(
        observations_df,
        "short_desc",
        states_df,
        {"periods": PERIOD_COLUMN, "units": "unit_desc"},
    )


def estimate_coverage(observations_df: DataFrame) -> DataFrame:
    """Count rows and approximate distinct series, states and areas per subject group and year.

    Each group also gets an all-years rollup row with a null year, computed by merging the yearly sketches.
    """
    distinct_keys = {
        "approx_series": ["short_desc"],
        "approx_states": ["state_alpha"],
        "approx_areas": AREA_COLUMNS,
    }
    sketches = [
        hll_sketch_agg(xxhash64(*columns), SKETCH_BITS).alias(name)
        for name, columns in distinct_keys.items()
    ]
    yearly_df = observations_df.groupBy("group_desc", "year").agg(
        count("*").alias("row_count"), *sketches
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in distinct_keys
    ]
    exploded_df = yearly_df.withColumn("year", explode(array("year", lit(None))))
    return exploded_df.groupBy("group_desc", "year").agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def find_duplicate_cells(observations_df: DataFrame) -> DataFrame:
    """Return cells with multiple rows. ``distinct_values`` is 1 for identical values and higher for conflicts."""
    cell_key = ["source_desc", *SOURCE_CELL_KEY]

    def count_rows_per_cell(df: DataFrame) -> DataFrame:
        value_counts_df = df.groupBy(*cell_key, "value").agg(count("*").alias("copies"))
        return value_counts_df.groupBy(*cell_key).agg(
            F.sum("copies").alias("row_count"), count("*").alias("distinct_values")
        )

    return aggregate_small_groups(
        observations_df, cell_key, count_rows_per_cell
    ).filter("row_count > 1")


def count_value_types(observations_df: DataFrame) -> DataFrame:
    """Count numeric, suppressed, blank and unparseable values per series and aggregation level."""
    keys = ["short_desc", "agg_level_desc"]
    trimmed_value = coalesce(trim_ascii("value"), lit(""))
    known_codes = {**SUPPRESSION_CODES, "blank": ""}
    # Numeric values (nearly all rows) pre-aggregate into one bucket per key; other values are grouped by their text.
    non_numeric_text = when(isnull(parse_number("value")), trimmed_value).alias("mark")
    buckets_df = observations_df.groupBy(*keys, non_numeric_text).agg(
        count("*").alias("size")
    )

    is_unparseable = ~col("mark").isin(*known_codes.values())
    type_conditions = {
        "numeric": isnull("mark"),
        **{value_type: col("mark") == code for value_type, code in known_codes.items()},
        "unreadable": is_unparseable,
    }
    bucket_size = col("size")
    return buckets_df.groupBy(*keys).agg(
        F.sum(bucket_size).alias("row_count"),
        *[
            F.sum(when(condition, bucket_size).otherwise(0)).alias(f"{value_type}_rows")
            for value_type, condition in type_conditions.items()
        ],
        F.min(when(is_unparseable, col("mark"))).alias("unreadable_example"),
    )
