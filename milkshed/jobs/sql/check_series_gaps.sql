SELECT series, state_alpha, CAST(month_date + INTERVAL 1 MONTH AS DATE) AS gap_start,
    CAST(next_month - INTERVAL 1 MONTH AS DATE) AS gap_end,
    CAST(datediff('month', month_date, next_month) - 1 AS INTEGER) AS months_missing
FROM (
    SELECT *, lead(month_date) OVER (PARTITION BY series, state_alpha ORDER BY month_date) AS next_month
    FROM $month_figures WHERE series <> 'herds'
)
WHERE months_missing > 0
