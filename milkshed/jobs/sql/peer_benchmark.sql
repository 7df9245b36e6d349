SELECT year, count(*) AS n_states, avg(x) AS mean_milk_per_cow_lb, stddev_samp(x) AS stddev_milk_per_cow_lb,
    median(x) AS median_milk_per_cow_lb, mad(x) AS mad_milk_per_cow_lb
FROM $yield_peers GROUP BY year
