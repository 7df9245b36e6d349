WITH figures AS (FROM $month_figures WHERE series = 'yield' AND figure IS NOT NULL),
full_years AS (
    SELECT state_alpha, year, avg(figure) AS mean FROM figures WHERE figure > 0 GROUP BY ALL HAVING count(*) = 12
),
factors AS (
    SELECT state_alpha, month_num, median(figure / mean) AS seasonal_factor
    FROM figures JOIN full_years USING (state_alpha, year) GROUP BY ALL
)
SELECT state_alpha, month_date, figure AS milk_per_cow_lb, seasonal_factor, figure / seasonal_factor AS adjusted_lb
FROM figures LEFT JOIN factors USING (state_alpha, month_num)
