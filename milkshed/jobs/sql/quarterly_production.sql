WITH published AS (
    SELECT state_alpha, year, max(number) AS own, CAST(list_position(
        ['JAN THRU MAR', 'APR THRU JUN', 'JUL THRU SEP', 'OCT THRU DEC'], reference_period_desc
    ) AS INTEGER) AS quarter
    FROM $raw_rows WHERE series = 'production' AND quarter IS NOT NULL GROUP BY ALL
),
summed AS (
    SELECT state_alpha, year, CAST(quarter(month_date) AS INTEGER) AS quarter,
        if(count(figure) = 3, sum(figure), NULL) AS months
    FROM $month_figures WHERE series = 'production' GROUP BY ALL
),
quarters AS (
    SELECT state_alpha, year, quarter, coalesce(own, months) AS production_lb,
        if(own IS NOT NULL, 'published', if(months IS NOT NULL, 'months', 'incomplete')) AS basis
    FROM published FULL JOIN summed USING (state_alpha, year, quarter)
)
SELECT now.*, (now.production_lb - was.production_lb) / nullif(was.production_lb, 0) AS production_yoy_pct
FROM quarters now
LEFT JOIN quarters was ON was.state_alpha = now.state_alpha AND was.quarter = now.quarter AND was.year = now.year - 1
