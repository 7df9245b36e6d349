WITH numbered AS (SELECT *, $value_number AS number FROM observations),
cells AS (
    SELECT short_desc, agg_level_desc, state_alpha, county_code, year, reference_period_desc,
        first(number ORDER BY load_time DESC, number DESC) FILTER (source_desc = 'CENSUS') AS census_value,
        first(number ORDER BY load_time DESC, number DESC) FILTER (source_desc = 'SURVEY') AS estimated_value
    FROM numbered GROUP BY ALL
)
SELECT *, (estimated_value - census_value) / nullif(census_value, 0) AS error_pct
FROM cells WHERE census_value IS NOT NULL AND estimated_value IS NOT NULL
