-- The counties' annual numbers.
SELECT short_desc, state_alpha, county_code, year, number AS county_value
FROM $source_cells
WHERE agg_level_desc = 'COUNTY' AND reference_period_desc = 'YEAR' AND county_code IS NOT NULL
    AND number IS NOT NULL
