SELECT request_id, count(*) FILTER (agg_level_desc = 'STATE') AS state_rows,
    count(*) FILTER (agg_level_desc = 'NATIONAL') AS national_rows,
    if(state_rows + national_rows = 0, 'empty', 'over_cap') AS problem
FROM series_requests wanted
LEFT JOIN $pullable_rows found
    ON found.sector_desc = wanted.sector_desc AND found.group_desc = wanted.group_desc
    AND found.commodity_desc = wanted.commodity_desc AND found.statisticcat_desc = wanted.statisticcat_desc
    AND found.freq_desc = wanted.freq_desc AND found.short_desc = wanted.short_desc
    AND (wanted.class_desc IS NULL OR found.class_desc = wanted.class_desc)
GROUP BY request_id
HAVING greatest(state_rows, national_rows) NOT BETWEEN 1 AND 50000
