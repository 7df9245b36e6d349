SELECT state_alpha, count(*) AS orphan_rows, min(month_date) AS first_month, max(month_date) AS last_month
FROM $monthly_panel ANTI JOIN $stage_production USING (state_alpha)
GROUP BY state_alpha
