SELECT source_desc, short_desc, agg_level_desc, state_alpha, county_code, year, reference_period_desc,
    count(*) AS row_count, count(DISTINCT [value]) AS distinct_values
FROM observations GROUP BY ALL HAVING row_count > 1
