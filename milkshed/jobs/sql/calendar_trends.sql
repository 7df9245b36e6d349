WITH figures AS (FROM $month_figures WHERE series = 'production'),
calendar AS (
    SELECT state_alpha, CAST(unnest(generate_series(opening, closing, INTERVAL 1 MONTH)) AS DATE) AS month_date
    FROM (SELECT state_alpha, min(month_date) AS opening, max(month_date) AS closing FROM figures GROUP BY ALL)
)
SELECT state_alpha, month_date, series IS NULL AS is_gap, figure AS milk_production_lb,
    (figure - lag(figure, 12) OVER months) / nullif(lag(figure, 12) OVER months, 0) AS production_yoy_pct,
    if(count(figure) OVER (months ROWS 11 PRECEDING) = 12, sum(figure) OVER (months ROWS 11 PRECEDING), NULL)
        AS rolling_12m_production_lb
FROM calendar LEFT JOIN figures USING (state_alpha, month_date)
WINDOW months AS (PARTITION BY state_alpha ORDER BY month_date)
