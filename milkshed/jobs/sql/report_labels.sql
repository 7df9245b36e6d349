SELECT state_alpha, month_date, strftime(month_date, '%b %Y') AS month_label,
    coalesce([$whole_text FOR x IN [milk_per_cow_lb]][1], '—') AS yield_label,
    [$quantity_text FOR x IN [milk_production_lb]][1] AS production_label,
    [$quantity_text FOR x IN [rolling_12m_production_lb]][1] AS trailing_label,
    [$percent_text FOR x IN [production_yoy_pct]][1] AS change_label
FROM $production_trends
