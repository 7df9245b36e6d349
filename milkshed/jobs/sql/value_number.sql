-- The number in the column `value`, or null.
CASE WHEN regexp_full_match(
        replace(value, ',', ''), '[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*')
    AND isfinite(try_cast(regexp_replace(value, '[, \t-\r]', '', 'g') AS DOUBLE))
THEN try_cast(regexp_replace(value, '[, \t-\r]', '', 'g') AS DOUBLE) END
