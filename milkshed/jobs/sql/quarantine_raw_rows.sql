WITH tested AS (
    SELECT *, CASE
        WHEN NOT coalesce(if(series = 'herds', reference_period_desc = 'YEAR', month_num IS NOT NULL
            OR reference_period_desc IN ('JAN THRU MAR', 'APR THRU JUN', 'JUL THRU SEP', 'OCT THRU DEC')), false)
            THEN 'bad_period'
        WHEN unit_desc <> right_unit THEN 'bad_unit'
        WHEN number IS NULL AND NOT regexp_full_match(coalesce(value, ''), '[ \t-\r]*\((D|NA|Z)\)[ \t-\r]*')
            THEN 'bad_value'
    END AS fault
    FROM $raw_rows
)
SELECT series, state_alpha, year, reference_period_desc, value, coalesce(fault, CASE
    WHEN count(DISTINCT [number]) OVER cell > 1 THEN 'conflict'
    WHEN row_number() OVER (cell ORDER BY value) > 1 THEN 'repeat'
END) AS reason
FROM tested
WINDOW cell AS (PARTITION BY series, state_alpha, year, reference_period_desc, fault)
QUALIFY reason IS NOT NULL
