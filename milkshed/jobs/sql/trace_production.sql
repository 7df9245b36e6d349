WITH raw AS (SELECT state_alpha, year, count(*) AS n FROM raw_production GROUP BY ALL),
staged AS (SELECT state_alpha, year, count(*) AS n, sum(milk_production_lb) AS lb FROM $stage_production GROUP BY ALL),
panel AS (SELECT state_alpha, year, count(*) AS n FROM $monthly_panel GROUP BY ALL),
annual AS (SELECT state_alpha, year, count(*) AS n, sum(annual_production_lb) AS lb FROM $annual_panel GROUP BY ALL)
SELECT state_alpha, year, coalesce(raw.n, 0) AS raw_rows, coalesce(staged.n, 0) AS staged_rows,
    coalesce(panel.n, 0) AS panel_rows, coalesce(annual.n, 0) AS annual_rows,
    staged.lb AS staged_production_lb, annual.lb AS annual_production_lb
FROM raw
FULL JOIN staged USING (state_alpha, year)
FULL JOIN panel USING (state_alpha, year)
FULL JOIN annual USING (state_alpha, year)
