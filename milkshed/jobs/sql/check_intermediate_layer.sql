WITH months AS $monthly_panel, years AS $annual_panel, yardstick AS $peer_benchmark, herds AS $herd_counts,
counts AS (
    SELECT 'monthly_panel' AS relation,
        count(*) - count(state_alpha) AS "not_null:state_alpha",
        count(*) - count(month_date) AS "not_null:month_date",
        count(*) - count(is_us_total) AS "not_null:is_us_total",
        (SELECT count(*) FROM months ANTI JOIN $stage_production USING (state_alpha)) AS "relationship:state_alpha",
        (SELECT count(*) FROM (SELECT 1 FROM months GROUP BY state_alpha, month_date HAVING count(*) > 1))
            AS unique_key,
        (SELECT count(*) FROM $check_reconciliation) AS reconciliation
    FROM months
    UNION ALL BY NAME
    SELECT 'annual_panel' AS relation,
        count(*) - count(state_alpha) AS "not_null:state_alpha",
        count(*) - count(year) AS "not_null:year",
        count(*) - count(is_complete_year) AS "not_null:is_complete_year",
        count(*) FILTER (months_reported NOT BETWEEN 1 AND 12) AS "range:months_reported",
        (SELECT count(*) FROM (SELECT 1 FROM years GROUP BY state_alpha, year HAVING count(*) > 1)) AS unique_key
    FROM years
    UNION ALL BY NAME
    SELECT 'peer_benchmark' AS relation,
        count(*) - count(year) AS "not_null:year",
        count(*) - count(mean_milk_per_cow_lb) AS "not_null:mean_milk_per_cow_lb",
        (SELECT count(*) FROM (SELECT 1 FROM yardstick GROUP BY year HAVING count(year) > 1)) AS "unique:year",
        count(*) FILTER (n_states NOT BETWEEN 20 AND 30) AS "range:n_states"
    FROM yardstick
    UNION ALL BY NAME
    SELECT 'herd_counts' AS relation,
        count(*) - count(state_alpha) AS "not_null:state_alpha",
        count(*) - count(year) AS "not_null:year",
        (SELECT count(*) FROM herds ANTI JOIN $stage_herds USING (state_alpha)) AS "relationship:state_alpha",
        (SELECT count(*) FROM (SELECT 1 FROM herds GROUP BY state_alpha, year HAVING count(*) > 1)) AS unique_key
    FROM herds
)
SELECT *, if(failures > 0, 'fail', 'pass') AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (relation)) INTO NAME check_name VALUE failures)
