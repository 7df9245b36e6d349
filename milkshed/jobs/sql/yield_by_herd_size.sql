SELECT year,
    CASE WHEN size >= 500 THEN 'large' WHEN size >= 100 THEN 'medium' WHEN size < 100 THEN 'small'
        ELSE 'unknown' END AS size_class,
    count(*) AS n_states, count(*) FILTER (is_productivity_outlier) AS outlier_states,
    avg(annual_milk_per_cow_lb) AS mean_milk_per_cow_lb, median(annual_milk_per_cow_lb) AS median_milk_per_cow_lb,
    avg(per_cow_percentile) AS mean_percentile
FROM $productivity_ranking
LEFT JOIN (SELECT state_alpha, year, max(cows_per_herd) AS size FROM $herd_consolidation GROUP BY ALL)
    USING (state_alpha, year)
GROUP BY year, size_class
