WITH raw AS (
    SELECT count(*) AS rows, count(DISTINCT user_id) AS users,
           count(*) FILTER (WHERE user_id IS NULL) AS null_users,
           count(*) FILTER (WHERE ts IS NULL OR ts <= 0) AS bad_ts,
           count(*) FILTER (WHERE behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy')) AS bad_behavior
    FROM behavior_log
)
SELECT 'behavior_enum' AS "check", 'HARD' AS level, CAST(bad_behavior AS VARCHAR) AS actual, '0' AS expect, coalesce(bad_behavior = 0, false) AS pass FROM raw
