-- The fraction x as a signed percentage.
coalesce(['-', '', '+'][sign(x) + 2] || [$tenths_text FOR y IN [x * 100]][1] || '%', '—')
