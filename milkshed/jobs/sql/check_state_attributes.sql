SELECT *, row_number() OVER (PARTITION BY state_alpha ORDER BY row_count DESC, state_name, state_fips) = 1 AS is_usual
FROM (
    SELECT state_alpha, state_name, state_fips, count(*) AS row_count,
        min(year) AS first_year, max(year) AS last_year
    FROM $raw_rows GROUP BY ALL
)
QUALIFY count(*) OVER (PARTITION BY state_alpha) > 1
