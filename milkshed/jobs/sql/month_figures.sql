-- Each series' greatest number per state and month.
SELECT series, state_alpha, year, month_num, month_date, max(number) AS figure
FROM $raw_rows WHERE month_num IS NOT NULL
GROUP BY ALL
