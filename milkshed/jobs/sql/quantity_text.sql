-- The number x as pounds.
coalesce(CASE WHEN abs(x) < 1e6 THEN $whole_text ELSE
    if(x < 0, '-', '')
    || [$tenths_text FOR y IN [x / CASE WHEN abs(x) < 1e9 THEN 1e6 WHEN abs(x) < 1e12 THEN 1e9 ELSE 1e12 END]][1]
    || CASE WHEN abs(x) < 1e9 THEN 'M' WHEN abs(x) < 1e12 THEN 'B' ELSE 'T' END
END || ' lb', '—')
