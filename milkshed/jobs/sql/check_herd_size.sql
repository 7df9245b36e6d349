SELECT state_alpha, year, licensed_herds, avg_milk_cow_head, cows_per_herd
FROM $herd_counts WHERE NOT (cows_per_herd > 0 AND cows_per_herd <= 5000)
