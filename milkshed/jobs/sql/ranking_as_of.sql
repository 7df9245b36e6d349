WITH closed AS (FROM revisions WHERE load_time < (SELECT date_trunc('month', max(load_time)) FROM revisions))
FROM (WITH revisions AS (FROM closed) FROM $revised_ranking)
