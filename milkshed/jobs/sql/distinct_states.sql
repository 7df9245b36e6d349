SELECT DISTINCT state_alpha FROM $production_trends WHERE state_alpha <> 'US'
