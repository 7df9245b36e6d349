SELECT state_alpha, state_name, state_fips, year, annual_milk_per_cow_lb, mean_milk_per_cow_lb, per_cow_zscore,
    productivity_rank, is_productivity_outlier
FROM $productivity_ranking
QUALIFY year = max(year) OVER ()
