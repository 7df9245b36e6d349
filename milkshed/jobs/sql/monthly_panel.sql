WITH month_rows AS (FROM $raw_rows WHERE series <> 'herds' AND month_num IS NOT NULL)
SELECT seen.*, seen.state_alpha = 'US' AS is_us_total,
    milk.number AS milk_production_lb, rate.number AS milk_per_cow_lb, cows.number AS milk_cow_head
FROM (SELECT DISTINCT state_alpha, state_name, state_fips, month_date, month_num, year FROM month_rows) seen
LEFT JOIN (FROM month_rows WHERE series = 'production') milk USING (state_alpha, month_date)
LEFT JOIN (FROM month_rows WHERE series = 'yield') rate USING (state_alpha, month_date)
LEFT JOIN (FROM month_rows WHERE series = 'inventory') cows USING (state_alpha, month_date)
