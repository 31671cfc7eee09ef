WITH raw AS (
    SELECT count(*) AS rows, count(DISTINCT user_id) AS users,
           count(*) FILTER (WHERE user_id IS NULL) AS null_users,
           count(*) FILTER (WHERE ts IS NULL OR ts <= 0) AS bad_ts,
           count(*) FILTER (WHERE behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy')) AS bad_behavior
    FROM behavior_log
),
det AS (
    SELECT count(*) AS rows, count(*) FILTER (WHERE ts IS NULL OR ts <= 0) AS bad_ts,
           min(dt) AS min_dt, max(dt) AS max_dt,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, ts, behavior FROM detail_prior)) AS dup
    FROM detail_prior
)
SELECT 'cleaning_loss' AS "check", 'SOFT' AS level, CAST(CASE WHEN raw.rows > 0 THEN printf('%.4f%%', (((2 * ((raw.rows - det.rows) * 100) * 10000 + (raw.rows)) // (2 * (raw.rows))) / 10000.0)) END AS VARCHAR) AS actual, '<5%' AS expect, coalesce(1 - det.rows / raw.rows < 0.05, false) AS pass FROM raw, det
