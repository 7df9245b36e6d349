WITH trends AS $production_trends, ranking AS $productivity_ranking, herds AS $herd_consolidation,
counts AS (
    SELECT 'production_trends' AS relation,
        count(*) - count(state_alpha) AS "not_null:state_alpha",
        count(*) - count(month_date) AS "not_null:month_date",
        count(*) - count(is_us_total) AS "not_null:is_us_total",
        (SELECT count(*) FROM trends ANTI JOIN $monthly_panel USING (state_alpha)) AS "relationship:state_alpha",
        (SELECT count(*) FROM (SELECT 1 FROM trends GROUP BY state_alpha, month_date HAVING count(*) > 1))
            AS unique_key,
        (SELECT count(*) FROM $check_yield_band) AS yield_band
    FROM trends
    UNION ALL BY NAME
    SELECT 'productivity_ranking' AS relation,
        count(*) - count(state_alpha) AS "not_null:state_alpha",
        count(*) - count(year) AS "not_null:year",
        count(*) - count(annual_milk_per_cow_lb) AS "not_null:annual_milk_per_cow_lb",
        count(*) - count(per_cow_zscore) AS "not_null:per_cow_zscore",
        (SELECT count(*) FROM ranking ANTI JOIN $peer_benchmark USING (year)) AS "relationship:year",
        count(*) FILTER (per_cow_percentile NOT BETWEEN 0 AND 1) AS "range:per_cow_percentile",
        (SELECT count(*) FROM (SELECT 1 FROM ranking GROUP BY state_alpha, year HAVING count(*) > 1)) AS unique_key
    FROM ranking
    UNION ALL BY NAME
    SELECT 'herd_consolidation' AS relation,
        count(*) - count(state_alpha) AS "not_null:state_alpha",
        count(*) - count(year) AS "not_null:year",
        count(*) FILTER (cows_per_herd NOT BETWEEN 0 AND 5000) AS "range:cows_per_herd",
        (SELECT count(*) FROM (SELECT 1 FROM herds GROUP BY state_alpha, year HAVING count(*) > 1)) AS unique_key,
        (SELECT count(*) FROM $check_herd_size) AS herd_size
    FROM herds
)
SELECT *, if(failures > 0, 'fail', 'pass') AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (relation)) INTO NAME check_name VALUE failures)
