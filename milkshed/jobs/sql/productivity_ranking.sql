WITH peers AS $yield_peers,
years AS (SELECT year, list(x) AS everyone FROM peers GROUP BY year)
SELECT state_alpha, state_name, state_fips, year, annual_milk_per_cow_lb, annual_production_lb,
    avg_milk_cow_head, yardstick.* EXCLUDE (year),
    (x - mean_milk_per_cow_lb) / nullif(stddev_milk_per_cow_lb, 0) AS per_cow_zscore,
    0.6745 * (x - median_milk_per_cow_lb) / nullif(mad_milk_per_cow_lb, 0) AS per_cow_modified_zscore,
    1 + len([other FOR other IN everyone IF other > x]) AS productivity_rank,
    len([other FOR other IN everyone IF other < x]) / greatest(n_states - 1, 1) AS per_cow_percentile,
    abs(per_cow_zscore) >= 2 AS is_productivity_outlier
FROM peers JOIN years USING (year) JOIN $peer_benchmark yardstick USING (year)
