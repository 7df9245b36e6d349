WITH fresh AS (
    SELECT series, state_alpha, try_cast(year AS INTEGER) AS year, reference_period_desc,
        max($value_number) AS new_value, true AS is_new
    FROM $ingest_extract_files records
    WHERE regexp_full_match(records.year, '[0-9]{4}') AND state_alpha <> '' AND reference_period_desc <> ''
    GROUP BY ALL
),
kept AS (
    SELECT series, state_alpha, year, reference_period_desc, max(number) AS old_value, true AS is_old
    FROM $raw_rows SEMI JOIN fresh USING (series, year)
    WHERE state_alpha <> '' AND reference_period_desc <> ''
    GROUP BY ALL
)
SELECT series, state_alpha, year, reference_period_desc,
    CASE WHEN is_old AND is_new THEN 'revised' WHEN is_new THEN 'added' ELSE 'removed' END AS change,
    old_value, new_value
FROM kept FULL JOIN fresh USING (series, state_alpha, year, reference_period_desc)
WHERE change <> 'revised' OR old_value IS DISTINCT FROM new_value
