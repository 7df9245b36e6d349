WITH pairs AS (
    SELECT unnest(peer), was.annual_milk_per_cow_lb AS old_yield_lb, now.annual_milk_per_cow_lb AS new_yield_lb,
        was.productivity_rank AS old_rank, now.productivity_rank AS new_rank,
        was.is_productivity_outlier AS old_is_outlier, now.is_productivity_outlier AS new_is_outlier
    FROM (SELECT *, struct_pack(state_alpha, state_name, state_fips, year) AS peer FROM $productivity_ranking) was
    FULL JOIN (SELECT *, struct_pack(state_alpha, state_name, state_fips, year) AS peer FROM $revised_ranking) now
        USING (peer)
)
SELECT state_alpha, state_name, state_fips, year,
    CASE WHEN old_yield_lb IS NULL THEN 'entered' WHEN new_yield_lb IS NULL THEN 'left'
        WHEN old_yield_lb <> new_yield_lb THEN 'revised' ELSE 'displaced' END AS change,
    old_yield_lb, new_yield_lb, old_rank, new_rank, old_is_outlier, new_is_outlier
FROM pairs
WHERE change <> 'displaced' OR old_rank <> new_rank OR old_is_outlier IS DISTINCT FROM new_is_outlier
