SELECT unnest(['trailing_production', 'trailing_yield', 'production_change', 'licensed_herds']) AS card,
    unnest([milk, rate || ' lb', growth, herds]) AS value_label,
    unnest([month_text, month_text, month_text, year_text]) AS period_label,
    unnest([NULL, NULL, NULL, herd_growth]) AS change_label
FROM (
    SELECT strftime(month_date, '%b %Y') AS month_text, CAST(year AS VARCHAR) AS year_text,
        [$quantity_text FOR x IN [rolling_12m_production_lb]][1] AS milk,
        coalesce([$whole_text FOR x IN [rolling_12m_milk_per_cow_lb]][1], '—') AS rate,
        [$percent_text FOR x IN [production_yoy_pct]][1] AS growth,
        [$whole_text FOR x IN [licensed_herds]][1] AS herds,
        [$percent_text FOR x IN [licensed_herds_yoy_pct]][1] AS herd_growth
    FROM $kpi_snapshot
)
