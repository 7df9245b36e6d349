WITH figures AS $month_figures
SELECT state_alpha, month_date, milk.figure AS milk_production_lb, rate.figure AS milk_per_cow_lb,
    cows.figure AS milk_cow_head, rate.figure * cows.figure AS implied_production_lb
FROM (FROM figures WHERE series = 'production') milk
JOIN (FROM figures WHERE series = 'yield') rate USING (state_alpha, month_date)
JOIN (FROM figures WHERE series = 'inventory') cows USING (state_alpha, month_date)
WHERE 100 * abs(milk.figure - implied_production_lb) > abs(implied_production_lb)
