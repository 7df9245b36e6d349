SELECT state_alpha, state_name, state_fips, year, is_us_total, is_other_states, licensed_herds,
    avg_milk_cow_head, avg_milk_cow_head / nullif(licensed_herds, 0) AS cows_per_herd
FROM $stage_herds
LEFT JOIN (SELECT state_alpha, year, avg_milk_cow_head FROM $annual_panel) USING (state_alpha, year)
