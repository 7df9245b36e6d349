SELECT state_alpha, state_name, state_fips, year, state_alpha = 'US' AS is_us_total,
    sum(milk_production_lb ORDER BY month_date) AS annual_production_lb,
    sum(milk_per_cow_lb ORDER BY month_date) AS annual_milk_per_cow_lb,
    avg(milk_cow_head ORDER BY month_date) AS avg_milk_cow_head,
    count(*) AS months_reported, months_reported = 12 AS is_complete_year
FROM $monthly_panel
GROUP BY state_alpha, state_name, state_fips, year
