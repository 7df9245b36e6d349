WITH years AS (
    SELECT state_alpha, year, sum(figure) AS production_lb
    FROM $month_figures WHERE series = 'production' AND state_alpha NOT IN ('US', 'OT')
    GROUP BY ALL HAVING production_lb > 0
)
SELECT *, row_number() OVER leaders AS producer_rank, production_lb / sum(production_lb) OVER everyone AS share,
    sum(production_lb) OVER leaders / sum(production_lb) OVER everyone AS cumulative_share,
    100 * (sum(production_lb) OVER leaders - production_lb) < 95 * sum(production_lb) OVER everyone AS is_major
FROM years
WINDOW everyone AS (PARTITION BY year), leaders AS (PARTITION BY year ORDER BY production_lb DESC, state_alpha)
