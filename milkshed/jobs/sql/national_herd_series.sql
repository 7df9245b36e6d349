SELECT year, licensed_herds, cows_per_herd
FROM $herd_consolidation WHERE state_alpha = 'US' AND licensed_herds IS NOT NULL
