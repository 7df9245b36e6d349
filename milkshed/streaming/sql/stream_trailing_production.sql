SELECT state_alpha, latest AS month_date, recent[1] AS milk_production_lb,
    if(len(recent) >= 12, list_sum(recent[:12]), NULL) AS rolling_12m_production_lb,
    (recent[1] - recent[13]) / nullif(recent[13], 0) AS production_yoy_pct
FROM (
    SELECT state_alpha, max(month_date) AS latest, list(milk ORDER BY month_date DESC) AS recent
    FROM $current_production GROUP BY state_alpha
)
