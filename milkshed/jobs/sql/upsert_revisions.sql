SELECT series, year, freq_desc, reference_period_desc, state_name, state_alpha, state_fips, short_desc,
    unit_desc, value, revision_id
FROM (
    FROM $winning_revisions
    UNION ALL BY NAME
    FROM $raw_rows kept WHERE NOT EXISTS (
        FROM revisions
        WHERE series = kept.series AND state_alpha = kept.state_alpha AND year = kept.year
            AND reference_period_desc IS NOT DISTINCT FROM kept.reference_period_desc
    )
)
