WITH staged AS (
    SELECT *, state_alpha = 'US' AS is_us_total FROM $raw_rows
    WHERE if(series = 'herds', reference_period_desc = 'YEAR', month_num IS NOT NULL)
),
repeats AS (SELECT series FROM staged GROUP BY series, state_alpha, year, month_num HAVING count(*) > 1),
counts AS (
    SELECT 'stage_' || name AS relation,
        (SELECT count(*) - count(state_alpha) FROM staged WHERE series = name) AS "not_null:state_alpha",
        (SELECT count(*) - count(is_us_total) FROM staged WHERE series = name) AS "not_null:is_us_total",
        if(name = 'herds', NULL, (SELECT count(*) - count(month_date) FROM staged WHERE series = name))
            AS "not_null:month_date",
        if(name = 'herds', (SELECT count(*) - count(year) FROM staged WHERE series = name), NULL)
            AS "not_null:year",
        (SELECT count(DISTINCT unit_desc) FROM staged WHERE series = name AND unit_desc <> right_unit)
            AS "accepted_values:unit_desc",
        (SELECT count(*) FROM repeats WHERE series = name) AS unique_key
    FROM (VALUES ('production'), ('yield'), ('inventory'), ('herds')) names(name)
)
SELECT *, if(failures > 0, 'fail', 'pass') AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (relation)) INTO NAME check_name VALUE failures)
