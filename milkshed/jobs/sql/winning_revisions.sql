-- Each cell's winning revision.
FROM revisions
QUALIFY 1 = row_number() OVER (
    PARTITION BY series, state_alpha, year, reference_period_desc ORDER BY load_time DESC, revision_id DESC
)
