-- Each cell of the source's regular programme with its current number.
SELECT short_desc, agg_level_desc, state_alpha, county_code, year, reference_period_desc,
    $label_month AS month_num, $value_number AS number
FROM observations WHERE source_desc = 'SURVEY'
QUALIFY 1 = row_number() OVER (
    PARTITION BY short_desc, agg_level_desc, state_alpha, county_code, year, reference_period_desc
    ORDER BY load_time DESC NULLS LAST, number DESC NULLS LAST
)
