SELECT file_id, series, count(year) AS records,
    count(*) FILTER (regexp_full_match(year, '[0-9]{4}') AND state_alpha <> '') AS accepted,
    records - accepted AS quarantined
FROM extract_files LEFT JOIN $ingest_extract_files USING (file_id, series)
GROUP BY file_id, series
