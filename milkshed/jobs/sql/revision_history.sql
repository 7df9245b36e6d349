WITH loads AS (
    SELECT *, $value_number AS cell_value FROM revisions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY series, state_alpha, year, reference_period_desc, load_time ORDER BY revision_id DESC
    )
),
starts AS (
    FROM loads
    WINDOW loaded AS (PARTITION BY series, state_alpha, year, reference_period_desc ORDER BY load_time)
    QUALIFY row_number() OVER loaded = 1 OR cell_value IS DISTINCT FROM lag(cell_value) OVER loaded
)
SELECT series, state_alpha, year, reference_period_desc, CAST(row_number() OVER cell AS INTEGER) AS version,
    revision_id, cell_value, load_time AS valid_from, lead(load_time) OVER cell AS valid_to
FROM starts
WINDOW cell AS (PARTITION BY series, state_alpha, year, reference_period_desc ORDER BY load_time)
