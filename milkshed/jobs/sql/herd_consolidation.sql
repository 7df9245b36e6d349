SELECT * EXCLUDE (herds, sizes),
    herds[-1] - herds[-2] AS licensed_herds_yoy,
    licensed_herds_yoy / nullif(herds[-2], 0) AS licensed_herds_yoy_pct,
    (sizes[-1] - sizes[-2]) / nullif(sizes[-2], 0) AS cows_per_herd_yoy_pct,
    100 * herds[-1] / nullif(herds[1], 0) AS herds_index_2015
FROM (
    SELECT *, list(licensed_herds) OVER so_far AS herds, list(cows_per_herd) OVER so_far AS sizes
    FROM $herd_counts
    WINDOW so_far AS (
        PARTITION BY state_alpha ORDER BY year, state_name, state_fips, licensed_herds, avg_milk_cow_head
        ROWS UNBOUNDED PRECEDING
    )
)
