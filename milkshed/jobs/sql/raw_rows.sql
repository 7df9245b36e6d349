-- All raw rows with their series, expected unit, number and month.
SELECT *, $value_number AS number, $label_month AS month_num, make_date(year, month_num, 1) AS month_date
FROM (
    SELECT 'production' AS series, 'LB' AS right_unit, * FROM raw_production
    UNION ALL BY NAME SELECT 'yield' AS series, 'LB / HEAD' AS right_unit, * FROM raw_yield
    UNION ALL BY NAME SELECT 'inventory' AS series, 'HEAD' AS right_unit, * FROM raw_inventory
    UNION ALL BY NAME SELECT 'herds' AS series, 'OPERATIONS' AS right_unit, * FROM raw_herds
)
