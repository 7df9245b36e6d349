SELECT relation, layer, if(layer = 'staging', 'view', 'table') AS stored_as, row_count,
    count(*) AS checks_run, count(*) FILTER (failures > 0) AS checks_failed
FROM $quality_report JOIN $relation_sizes USING (relation)
GROUP BY relation, layer, row_count
