-- The Gini coefficient is taken here from the area under the curve of cumulative shares.
SELECT year, count(*) AS n_states, count(*) FILTER (is_major) AS major_states, max(share) AS top_share,
    sum(share ** 2) AS herfindahl_index, avg(2 * cumulative_share - share) - 1 AS gini
FROM $major_producers GROUP BY year
