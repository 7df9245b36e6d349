SELECT 'raw' AS layer, * FROM $check_raw_layer
UNION ALL SELECT 'staging', * FROM $check_staging_layer
UNION ALL SELECT 'intermediate', * FROM $check_intermediate_layer
UNION ALL SELECT 'marts', * FROM $check_mart_layer
