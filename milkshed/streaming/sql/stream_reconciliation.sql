SELECT *, states_production_lb / nullif(us_production_lb, 0) AS coverage_ratio,
    CASE WHEN states_production_lb + us_production_lb IS NULL THEN 'pending'
        WHEN coverage_ratio BETWEEN 0.90 AND 1.00 THEN 'pass' ELSE 'fail' END AS status
FROM (
    SELECT month_date, count(milk) FILTER (state_alpha <> 'US') AS states_reporting,
        sum(milk) FILTER (state_alpha <> 'US') AS states_production_lb,
        max(milk) FILTER (state_alpha = 'US') AS us_production_lb
    FROM $current_production GROUP BY month_date
)
