WITH best AS (
    FROM $productivity_ranking
    QUALIFY row_number() OVER (PARTITION BY state_alpha, year ORDER BY productivity_rank) = 1
),
runs AS (
    SELECT *, year - row_number() OVER (PARTITION BY state_alpha, is_productivity_outlier ORDER BY year) AS run
    FROM best
)
SELECT now.state_alpha, now.year, now.productivity_rank, now.per_cow_percentile,
    was.productivity_rank AS prior_rank, prior_rank - now.productivity_rank AS places_gained,
    min(now.productivity_rank) OVER (PARTITION BY now.state_alpha ORDER BY now.year) AS best_rank_so_far,
    if(now.is_productivity_outlier, row_number() OVER (
        PARTITION BY now.state_alpha, now.is_productivity_outlier, now.run ORDER BY now.year
    ), 0) AS outlier_streak
FROM runs now LEFT JOIN best was ON was.state_alpha = now.state_alpha AND was.year = now.year - 1
