WITH mart AS $herd_consolidation
SELECT state_alpha, state_name, year, licensed_herds, cows_per_herd, herds_index_2015
FROM mart
WHERE state_alpha NOT IN ('US', 'OT') AND year = (SELECT max(year) FROM mart WHERE licensed_herds IS NOT NULL)
