SELECT state_alpha, state_name, state_fips, peer.year, yardstick.year AS benchmark_year, annual_milk_per_cow_lb,
    (x - mean_milk_per_cow_lb) / nullif(stddev_milk_per_cow_lb, 0) AS per_cow_zscore,
    0.6745 * (x - median_milk_per_cow_lb) / nullif(mad_milk_per_cow_lb, 0) AS per_cow_modified_zscore,
    abs(per_cow_zscore) >= 2 AS is_outlier, abs(per_cow_modified_zscore) >= 3.5 AS is_robust_outlier
FROM $yield_peers peer JOIN $peer_benchmark yardstick ON yardstick.year = peer.year - 1
