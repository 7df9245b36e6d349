SELECT * EXCLUDE (milk, rates),
    milk[-1] - milk[-13] AS production_lb_yoy, production_lb_yoy / nullif(milk[-13], 0) AS production_yoy_pct,
    rates[-1] - rates[-13] AS per_cow_lb_yoy, per_cow_lb_yoy / nullif(rates[-13], 0) AS per_cow_yoy_pct,
    if(len(milk) >= 12, list_sum(milk[-12:]), NULL) AS rolling_12m_production_lb,
    if(len(rates) >= 12, list_sum(rates[-12:]), NULL) AS rolling_12m_milk_per_cow_lb
FROM (
    SELECT *, list(milk_production_lb) OVER last_13 AS milk, list(milk_per_cow_lb) OVER last_13 AS rates
    FROM $monthly_panel
    WINDOW last_13 AS (
        PARTITION BY state_alpha
        ORDER BY month_date, state_name, state_fips, milk_production_lb, milk_per_cow_lb, milk_cow_head
        ROWS 12 PRECEDING
    )
)
