WITH raw AS $raw_rows,
repeats AS (SELECT series FROM raw GROUP BY series, state_alpha, year, reference_period_desc HAVING count(*) > 1),
counts AS (
    SELECT 'raw_' || name AS relation,
        (SELECT count(*) - count(year) FROM raw WHERE series = name) AS "not_null:year",
        (SELECT count(*) - count(state_alpha) FROM raw WHERE series = name) AS "not_null:state_alpha",
        (SELECT count(*) FROM repeats WHERE series = name) AS unique_key
    FROM (VALUES ('production'), ('yield'), ('inventory'), ('herds')) names(name)
)
SELECT *, if(failures > 0, 'fail', 'pass') AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (relation)) INTO NAME check_name VALUE failures)
