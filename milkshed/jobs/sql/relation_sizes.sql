SELECT 'raw_production' AS relation, count(*) AS row_count FROM raw_production
UNION ALL SELECT 'raw_yield', count(*) FROM raw_yield
UNION ALL SELECT 'raw_inventory', count(*) FROM raw_inventory
UNION ALL SELECT 'raw_herds', count(*) FROM raw_herds
UNION ALL SELECT 'stage_production', count(*) FROM $stage_production
UNION ALL SELECT 'stage_yield', count(*) FROM $stage_yield
UNION ALL SELECT 'stage_inventory', count(*) FROM $stage_inventory
UNION ALL SELECT 'stage_herds', count(*) FROM $stage_herds
UNION ALL SELECT 'monthly_panel', count(*) FROM $monthly_panel
UNION ALL SELECT 'annual_panel', count(*) FROM $annual_panel
UNION ALL SELECT 'peer_benchmark', count(*) FROM $peer_benchmark
UNION ALL SELECT 'herd_counts', count(*) FROM $herd_counts
UNION ALL SELECT 'production_trends', count(*) FROM $production_trends
UNION ALL SELECT 'productivity_ranking', count(*) FROM $productivity_ranking
UNION ALL SELECT 'herd_consolidation', count(*) FROM $herd_consolidation
