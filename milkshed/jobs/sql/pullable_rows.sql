-- The observations that a pull draws on.
SELECT *, state_fips_code AS state_fips
FROM observations WHERE source_desc = 'SURVEY' AND year >= 2015 AND agg_level_desc IN ('STATE', 'NATIONAL')
