SELECT year, month_num, month_date, state_name, state_alpha, state_fips, state_alpha = 'US' AS is_us_total,
    state_alpha = 'OT' AS is_other_states, number AS milk_per_cow_lb, short_desc, unit_desc
FROM $raw_rows WHERE series = 'yield' AND month_num IS NOT NULL
