WITH cells AS (FROM $source_cells WHERE number IS NOT NULL AND short_desc NOT LIKE '%/%')
SELECT *, states_sum / nullif(national_value, 0) AS coverage_ratio,
    coalesce(coverage_ratio BETWEEN 0.90 AND 1.00, false) AS in_band
FROM (
    SELECT short_desc, year, reference_period_desc, count(*) AS state_cells, sum(number) AS states_sum
    FROM cells WHERE agg_level_desc = 'STATE' GROUP BY ALL
) JOIN (
    SELECT short_desc, year, reference_period_desc, max(number) AS national_value
    FROM cells WHERE agg_level_desc = 'NATIONAL' GROUP BY ALL
) USING (short_desc, year, reference_period_desc)
