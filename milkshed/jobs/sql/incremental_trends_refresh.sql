WITH revised AS $upsert_revisions
FROM (
    WITH raw_production AS (SELECT * EXCLUDE (series) FROM revised WHERE series = 'production'),
        raw_yield AS (SELECT * EXCLUDE (series) FROM revised WHERE series = 'yield'),
        raw_inventory AS (SELECT * EXCLUDE (series) FROM revised WHERE series = 'inventory')
    FROM $production_trends
)
