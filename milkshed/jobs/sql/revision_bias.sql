WITH moves AS (
    SELECT series, year, $value_number AS now, (
        SELECT max(number) FROM $raw_rows kept
        WHERE kept.series = won.series AND kept.state_alpha = won.state_alpha AND kept.year = won.year
            AND kept.reference_period_desc IS NOT DISTINCT FROM won.reference_period_desc
    ) AS was
    FROM $winning_revisions won
)
SELECT series, year, count(*) AS revised_cells, count(*) FILTER (now > was) AS raised,
    count(*) FILTER (now < was) AS lowered, count(*) - count(now) AS withdrawn,
    avg((now - was) / nullif(was, 0)) AS mean_change_pct,
    avg(abs((now - was) / nullif(was, 0))) AS mean_absolute_change_pct
FROM moves WHERE was IS NOT NULL GROUP BY series, year
