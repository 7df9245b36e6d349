WITH arrivals AS (
    SELECT DISTINCT revision_id, state_alpha, make_date(year, $label_month, 1) AS month_date, load_time,
        $value_number AS milk_per_cow_lb
    FROM revisions WHERE series = 'yield'
)
SELECT arrivals.*, figure AS stored_milk_per_cow_lb
FROM arrivals LEFT JOIN (FROM $month_figures WHERE series = 'yield') USING (state_alpha, month_date)
WHERE month_date IS NOT NULL AND milk_per_cow_lb NOT BETWEEN 1200 AND 2600
