SELECT *, abs(zscore) >= 2 AS is_outlier
FROM (
    SELECT *, count(*) OVER peers AS n_peers,
        (county_value - avg(county_value) OVER peers) / nullif(stddev_samp(county_value) OVER peers, 0) AS zscore,
        0.6745 * (county_value - median(county_value) OVER peers) / nullif(mad(county_value) OVER peers, 0)
            AS modified_zscore,
        rank() OVER (peers ORDER BY county_value DESC) AS peer_rank,
        percent_rank() OVER (peers ORDER BY county_value) AS peer_percentile
    FROM $county_values
    WINDOW peers AS (PARTITION BY short_desc, state_alpha, year)
)
