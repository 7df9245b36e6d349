SELECT month_date, states_production_lb, milk_production_lb AS us_production_lb,
    states_production_lb / nullif(us_production_lb, 0) AS coverage_ratio
FROM (
    SELECT *,
        sum(milk_production_lb) FILTER (state_alpha <> 'US') OVER (PARTITION BY month_date) AS states_production_lb
    FROM $monthly_panel
)
WHERE state_alpha = 'US' AND states_production_lb IS NOT NULL
    AND (us_production_lb = 0 OR coverage_ratio NOT BETWEEN 0.90 AND 1.00)
