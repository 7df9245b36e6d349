-- Each state month's production after all revisions.
SELECT state_alpha, make_date(year, $label_month, 1) AS month_date, max($value_number) AS milk
FROM $upsert_revisions WHERE series = 'production' AND month_date IS NOT NULL
GROUP BY ALL
