SELECT series, CAST(load_time AS DATE) AS load_date, count(*) AS revision_count,
    count(*) - count($value_number) AS without_number,
    count(*) FILTER (received_at > load_time + INTERVAL 24 HOURS) AS late_count,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM revisions)
GROUP BY series, load_date
