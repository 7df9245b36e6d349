WITH years AS (
    SELECT state_alpha, year, sum(figure) FILTER (series = 'production') AS milk,
        avg(figure) FILTER (series = 'inventory') AS cows
    FROM $month_figures WHERE series IN ('production', 'inventory') AND figure > 0
    GROUP BY ALL HAVING count(*) = 24
)
SELECT now.state_alpha, now.year, now.milk - was.milk AS production_change_lb,
    (now.cows - was.cows) * (was.milk / was.cows) AS cow_effect_lb,
    (now.milk / now.cows - was.milk / was.cows) * now.cows AS yield_effect_lb
FROM years now JOIN years was ON was.state_alpha = now.state_alpha AND was.year = now.year - 1
