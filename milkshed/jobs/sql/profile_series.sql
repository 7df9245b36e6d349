SELECT short_desc, count(*) AS row_count, min(year) AS first_year, max(year) AS last_year,
    count(DISTINCT year) AS year_count, count(DISTINCT state_alpha) AS state_count,
    list_sort(list_distinct(list(reference_period_desc))) AS periods,
    list_sort(list_distinct(list(unit_desc))) AS units
FROM observations GROUP BY short_desc
