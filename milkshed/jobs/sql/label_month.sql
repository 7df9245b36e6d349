-- The month that the column `reference_period_desc` names, or null.
CAST(list_position(
    ['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'], reference_period_desc
) AS INTEGER)
