WITH revised AS $upsert_revisions
SELECT report, state_alpha, year, month_date, measure, amount
FROM (
    WITH raw_production AS (SELECT * EXCLUDE (series, revision_id) FROM revised WHERE series = 'production'),
        raw_yield AS (SELECT * EXCLUDE (series, revision_id) FROM revised WHERE series = 'yield'),
        raw_inventory AS (SELECT * EXCLUDE (series, revision_id) FROM revised WHERE series = 'inventory'),
        raw_herds AS (SELECT * EXCLUDE (series, revision_id) FROM revised WHERE series = 'herds')
    SELECT 'consolidation_movers' AS report, state_alpha, year,
        unnest(['licensed_herds', 'cows_per_herd', 'herds_index_2015']) AS measure,
        unnest([licensed_herds, cows_per_herd, herds_index_2015]) AS amount
    FROM $consolidation_movers
    UNION ALL BY NAME
    SELECT 'kpi_snapshot' AS report, year, month_date,
        unnest(['rolling_12m_production_lb', 'rolling_12m_milk_per_cow_lb', 'production_yoy_pct', 'licensed_herds',
            'licensed_herds_yoy_pct']) AS measure,
        unnest([rolling_12m_production_lb, rolling_12m_milk_per_cow_lb, production_yoy_pct, licensed_herds,
            licensed_herds_yoy_pct]) AS amount
    FROM $kpi_snapshot
    UNION ALL BY NAME
    SELECT 'latest_leaderboard' AS report, state_alpha, year,
        unnest(['annual_milk_per_cow_lb', 'mean_milk_per_cow_lb', 'per_cow_zscore', 'productivity_rank',
            'is_productivity_outlier']) AS measure,
        unnest([annual_milk_per_cow_lb, mean_milk_per_cow_lb, per_cow_zscore, productivity_rank,
            is_productivity_outlier::DOUBLE]) AS amount
    FROM $latest_leaderboard
    UNION ALL BY NAME
    SELECT 'national_herd_series' AS report, year,
        unnest(['licensed_herds', 'cows_per_herd']) AS measure, unnest([licensed_herds, cows_per_herd]) AS amount
    FROM $national_herd_series
    UNION ALL BY NAME
    SELECT 'production_pivot' AS report, month_date,
        unnest(['ca', 'wi', 'id', 'tx']) AS measure, unnest([ca, wi, id, tx]) AS amount
    FROM $production_pivot
    UNION ALL BY NAME
    SELECT 'distinct_states' AS report, state_alpha FROM $distinct_states
)
