SELECT state_alpha, month_date, milk_per_cow_lb
FROM $monthly_panel WHERE milk_per_cow_lb NOT BETWEEN 1200 AND 2600
