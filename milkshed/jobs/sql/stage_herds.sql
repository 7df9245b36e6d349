SELECT year, state_name, state_alpha, state_fips, state_alpha = 'US' AS is_us_total,
    state_alpha = 'OT' AS is_other_states, number AS licensed_herds, short_desc, unit_desc
FROM $raw_rows WHERE series = 'herds' AND reference_period_desc = 'YEAR'
