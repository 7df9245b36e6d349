SELECT series, state_alpha, year, reference_period_desc, revision_id, load_time, value,
    $value_number AS cell_value, count(DISTINCT revision_id) OVER cell AS revision_count
FROM revisions
WINDOW cell AS (PARTITION BY series, state_alpha, year, reference_period_desc)
QUALIFY row_number() OVER (cell ORDER BY load_time DESC, revision_id DESC) = 1
