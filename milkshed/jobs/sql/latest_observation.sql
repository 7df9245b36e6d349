WITH dated AS (
    SELECT *, if(month_num IS NULL, 'year', 'month') AS grain, make_date(year, coalesce(month_num, 1), 1) AS start
    FROM $source_cells WHERE number IS NOT NULL AND (month_num IS NOT NULL OR reference_period_desc = 'YEAR')
)
SELECT *, period_start < max(period_start) OVER (PARTITION BY short_desc, agg_level_desc, grain) AS is_stale
FROM (
    SELECT short_desc, agg_level_desc, state_alpha, county_code, grain,
        max(start) AS period_start, arg_max(number, start) AS latest_value
    FROM dated GROUP BY ALL
)
