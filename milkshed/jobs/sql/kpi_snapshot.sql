FROM (
    SELECT month_date, rolling_12m_production_lb, rolling_12m_milk_per_cow_lb, production_yoy_pct
    FROM $production_trends WHERE state_alpha = 'US' AND rolling_12m_production_lb IS NOT NULL
    ORDER BY ALL DESC NULLS LAST LIMIT 1
) POSITIONAL JOIN (
    SELECT year, licensed_herds, licensed_herds_yoy_pct
    FROM $herd_consolidation WHERE state_alpha = 'US' AND licensed_herds IS NOT NULL
    ORDER BY ALL DESC NULLS LAST LIMIT 1
)
WHERE month_date IS NOT NULL AND year IS NOT NULL
