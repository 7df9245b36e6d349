WITH cells AS (FROM $source_cells WHERE reference_period_desc = 'YEAR' AND short_desc NOT LIKE '%/%')
SELECT *, coverage_ratio BETWEEN 0.90 AND 1.00 AS in_band
FROM (
    SELECT short_desc, state_alpha, county.county_code, year, county.number AS county_value,
        state.number AS state_value, county.number / nullif(state.number, 0) AS county_share,
        sum(county.number) OVER (PARTITION BY short_desc, state_alpha, year) / nullif(state.number, 0)
            AS coverage_ratio
    FROM (FROM cells WHERE agg_level_desc = 'COUNTY' AND county_code IS NOT NULL) county
    LEFT JOIN (FROM cells WHERE agg_level_desc = 'STATE' AND county_code IS NULL) state
        USING (short_desc, state_alpha, year)
)
