SELECT *, 0.6745 * (milk_per_cow_lb - median_lb) / nullif(mad_lb, 0) AS modified_zscore
FROM (
    SELECT state_alpha, month_date, figure AS milk_per_cow_lb, count(*) OVER peers AS n_states,
        median(figure) OVER peers AS median_lb, mad(figure) OVER peers AS mad_lb
    FROM $month_figures WHERE series = 'yield' AND state_alpha NOT IN ('US', 'OT') AND figure IS NOT NULL
    WINDOW peers AS (PARTITION BY month_date)
)
WHERE abs(modified_zscore) >= 3.5
