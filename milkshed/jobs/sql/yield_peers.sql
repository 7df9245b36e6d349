-- The annual rows that are compared with each other, with their yield as x.
SELECT *, annual_milk_per_cow_lb AS x FROM $annual_panel
WHERE state_alpha <> 'US' AND months_reported = 12 AND x IS NOT NULL
