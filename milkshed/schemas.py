"""Explicit schemas for all warehouse inputs and outputs."""

PERIOD_COLUMN = "reference_period_desc"
STATE = ("state_alpha", "state_name", "state_fips")

# The nine columns of a raw table, in CSV snapshot order.
RAW_COLUMNS = (
    "year",
    "freq_desc",
    "reference_period_desc",
    "state_name",
    "state_alpha",
    "state_fips",
    "short_desc",
    "unit_desc",
    "value",
)
# All columns except year are strings, to preserve leading zeros, thousands separators and suppression codes.
RAW_TYPES = {name: "int" if name == "year" else "string" for name in RAW_COLUMNS}
RAW_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RAW_TYPES.items())

# Source header aliases for raw columns, in order of preference.
RAW_ALIASES = {
    "state_fips": ("state_fips_code", "state_fips"),
    "value": ("Value", "value", "VALUE"),
}

# A cell is one published value. Its key should be unique, but the data may contain duplicates.
CELL_KEY = ("series", "state_alpha", "year", PERIOD_COLUMN)

INPUT_SCHEMAS = {
    "raw_production": RAW_SCHEMA,
    "raw_yield": RAW_SCHEMA,
    "raw_inventory": RAW_SCHEMA,
    "raw_herds": RAW_SCHEMA,
    "observations": """
        source_desc string, sector_desc string, group_desc string, commodity_desc string, class_desc string,
        statisticcat_desc string, unit_desc string, short_desc string, agg_level_desc string,
        state_fips_code string, state_alpha string, state_name string, county_code string, county_name string,
        year int, freq_desc string, reference_period_desc string, load_time timestamp_ntz, value string,
        cv_pct string, footnote string""",
    "series_requests": """
        request_id bigint, sector_desc string, group_desc string, commodity_desc string, class_desc string,
        statisticcat_desc string, freq_desc string, short_desc string""",
    "extract_files": """
        file_id bigint, series string, agg_level_desc string, fetched_at timestamp_ntz, body string""",
    "revisions": f"""
        revision_id bigint, series string, {RAW_SCHEMA},
        load_time timestamp_ntz, received_at timestamp_ntz""",
}

MART_SCHEMAS = {
    "production_trends": """
        state_alpha string, state_name string, state_fips string, month_date date, month_num int, year int,
        is_us_total boolean, milk_production_lb double, milk_per_cow_lb double, milk_cow_head double,
        production_lb_yoy double, production_yoy_pct double, per_cow_lb_yoy double, per_cow_yoy_pct double,
        rolling_12m_production_lb double, rolling_12m_milk_per_cow_lb double""",
    "productivity_ranking": """
        state_alpha string, state_name string, state_fips string, year int, annual_milk_per_cow_lb double,
        annual_production_lb double, avg_milk_cow_head double, n_states bigint, mean_milk_per_cow_lb double,
        stddev_milk_per_cow_lb double, median_milk_per_cow_lb double, mad_milk_per_cow_lb double,
        per_cow_zscore double, per_cow_modified_zscore double, productivity_rank bigint,
        per_cow_percentile double, is_productivity_outlier boolean""",
    "herd_consolidation": """
        state_alpha string, state_name string, state_fips string, year int, is_us_total boolean,
        is_other_states boolean, licensed_herds double, avg_milk_cow_head double, cows_per_herd double,
        licensed_herds_yoy double, licensed_herds_yoy_pct double, cows_per_herd_yoy_pct double,
        herds_index_2015 double""",
}
