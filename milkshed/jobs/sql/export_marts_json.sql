-- The outer joins give an empty mart one blank row, which only supplies its column names.
WITH records AS (
    SELECT mart, to_json(mart_row) AS record, state_alpha IS NOT NULL AS is_real
    FROM (SELECT 'production_trends' AS mart) LEFT JOIN $production_trends mart_row ON true
    UNION ALL SELECT mart, to_json(mart_row), state_alpha IS NOT NULL
    FROM (SELECT 'productivity_ranking' AS mart) LEFT JOIN $productivity_ranking mart_row ON true
    UNION ALL SELECT mart, to_json(mart_row), state_alpha IS NOT NULL
    FROM (SELECT 'herd_consolidation' AS mart) LEFT JOIN $herd_consolidation mart_row ON true
),
entries AS (
    SELECT mart, column_name, is_real, json_type(record, column_name) AS kind, record ->> column_name AS text
    FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
)
SELECT mart, column_name, count(*) FILTER (is_real) AS records,
    count(*) FILTER (is_real AND kind = 'NULL') AS explicit_nulls,
    min(try_cast(text AS DOUBLE)) FILTER (kind NOT IN ('VARCHAR', 'BOOLEAN')) AS min_number,
    max(try_cast(text AS DOUBLE)) FILTER (kind NOT IN ('VARCHAR', 'BOOLEAN')) AS max_number,
    min(text) FILTER (kind IN ('VARCHAR', 'BOOLEAN')) AS min_text,
    max(text) FILTER (kind IN ('VARCHAR', 'BOOLEAN')) AS max_text
FROM entries GROUP BY mart, column_name
