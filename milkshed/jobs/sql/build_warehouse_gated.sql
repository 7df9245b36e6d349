WITH RECURSIVE links AS (
    SELECT relation, unnest(inputs) AS input FROM (VALUES
        ('stage_production', ['raw_production']), ('stage_yield', ['raw_yield']),
        ('stage_inventory', ['raw_inventory']), ('stage_herds', ['raw_herds']),
        ('monthly_panel', ['stage_production', 'stage_yield', 'stage_inventory']),
        ('annual_panel', ['monthly_panel']), ('production_trends', ['monthly_panel']),
        ('peer_benchmark', ['annual_panel']), ('productivity_ranking', ['annual_panel', 'peer_benchmark']),
        ('herd_counts', ['stage_herds', 'annual_panel']), ('herd_consolidation', ['herd_counts'])
    ) lineage(relation, inputs)
),
upstream AS (
    FROM links UNION SELECT upstream.relation, links.input FROM upstream JOIN links ON links.relation = upstream.input
),
gates AS (
    SELECT relation, count(*) FILTER (failures > 0 AND check_name <> 'unique_key') AS failed
    FROM $quality_report GROUP BY relation
)
SELECT relation, CASE WHEN skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
    if(skipped, NULL, row_count) AS row_count, if(skipped, NULL, failed) AS checks_failed
FROM (
    SELECT *, relation IN (
        SELECT relation FROM upstream WHERE input IN (SELECT relation FROM gates WHERE failed > 0)
    ) AS skipped
    FROM gates JOIN $relation_sizes USING (relation)
)
