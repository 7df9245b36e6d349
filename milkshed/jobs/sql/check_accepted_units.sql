SELECT series, unit_desc, count(*) AS row_count, count(DISTINCT state_alpha) AS state_count
FROM $raw_rows
WHERE unit_desc <> right_unit AND if(series = 'herds', reference_period_desc = 'YEAR', month_num IS NOT NULL)
GROUP BY series, unit_desc
