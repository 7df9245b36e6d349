SELECT short_desc, agg_level_desc, state_alpha, county_code, year, count(*) AS months_reported,
    count(number) AS months_with_number, count(*) = 12 AS is_complete_year,
    sum(number) AS annual_sum, avg(number) AS monthly_mean
FROM $source_cells WHERE month_num IS NOT NULL GROUP BY ALL
