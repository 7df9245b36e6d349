SELECT month_date,
    max(milk_production_lb) FILTER (state_alpha = 'CA') AS ca,
    max(milk_production_lb) FILTER (state_alpha = 'WI') AS wi,
    max(milk_production_lb) FILTER (state_alpha = 'ID') AS id,
    max(milk_production_lb) FILTER (state_alpha = 'TX') AS tx
FROM $production_trends WHERE state_alpha IN ('CA', 'WI', 'ID', 'TX')
GROUP BY month_date
