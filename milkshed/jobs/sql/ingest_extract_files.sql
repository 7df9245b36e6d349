-- A file is cut into fields, each with the comma or line end after it; line ends then number the records.
WITH pieces AS (
    SELECT file_id, series, unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(
            ltrim(body, chr(10) || chr(13)) || chr(10), '(("[^"]*")+|[^,\r\n]*)(,|[\r\n]+)'
        ) AS found
        FROM extract_files
    )
),
fields AS (
    SELECT *, if(piece[-1] = ',', piece[:-2], rtrim(piece, chr(10) || chr(13))) AS bare,
        count(*) FILTER (piece[-1] <> ',') OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM pieces
),
records AS (
    SELECT file_id, series, line,
        list(if(bare[1] = '"', replace(bare[2:-2], '""', '"'), bare) ORDER BY place) AS texts
    FROM fields GROUP BY ALL
),
headers AS (
    SELECT file_id, map(list(name), list(place)) AS at_name
    FROM (
        SELECT file_id, name, max(place) AS place
        FROM (SELECT file_id, unnest(texts) AS name, generate_subscripts(texts, 1) AS place FROM records WHERE line = 0)
        GROUP BY ALL
    )
    GROUP BY file_id
)
SELECT file_id, series,
    coalesce(texts[at_name['year']], '') AS year,
    coalesce(texts[at_name['freq_desc']], '') AS freq_desc,
    coalesce(texts[at_name['reference_period_desc']], '') AS reference_period_desc,
    coalesce(texts[at_name['state_name']], '') AS state_name,
    coalesce(texts[at_name['state_alpha']], '') AS state_alpha,
    coalesce(texts[coalesce(at_name['state_fips_code'], at_name['state_fips'])], '') AS state_fips,
    coalesce(texts[at_name['short_desc']], '') AS short_desc,
    coalesce(texts[at_name['unit_desc']], '') AS unit_desc,
    coalesce(texts[coalesce(at_name['Value'], at_name['value'], at_name['VALUE'])], '') AS value
FROM records JOIN headers USING (file_id)
WHERE line > 0
