WITH texts AS (
    SELECT short_desc, agg_level_desc, $value_number AS number,
        trim(coalesce(value, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS text,
        number IS NULL AND text NOT IN ('(D)', '(NA)', '(Z)', '') AS unreadable
    FROM observations
)
SELECT short_desc, agg_level_desc, count(*) AS row_count, count(number) AS numeric_rows,
    count(*) FILTER (text = '(D)') AS withheld_rows, count(*) FILTER (text = '(NA)') AS unavailable_rows,
    count(*) FILTER (text = '(Z)') AS negligible_rows, count(*) FILTER (text = '') AS blank_rows,
    count(*) FILTER (unreadable) AS unreadable_rows, min(text) FILTER (unreadable) AS unreadable_example
FROM texts GROUP BY short_desc, agg_level_desc
