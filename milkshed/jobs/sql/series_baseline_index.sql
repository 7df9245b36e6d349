SELECT short_desc, agg_level_desc, state_alpha, county_code, year, number AS annual_value,
    lag(year) OVER history AS prior_year,
    (number - lag(number) OVER history) / nullif(lag(number) OVER history, 0) AS change_pct,
    first_value(year) OVER history AS base_year,
    100 * number / nullif(first_value(number) OVER history, 0) AS base_index
FROM $source_cells WHERE reference_period_desc = 'YEAR'
WINDOW history AS (PARTITION BY short_desc, agg_level_desc, state_alpha, county_code ORDER BY year)
