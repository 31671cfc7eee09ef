WITH det AS (
    SELECT count(*) AS rows, count(*) FILTER (WHERE ts IS NULL OR ts <= 0) AS bad_ts,
           min(dt) AS min_dt, max(dt) AS max_dt,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, ts, behavior FROM detail_prior)) AS dup
    FROM detail_prior
)
SELECT 'detail_bad_ts' AS "check", 'HARD' AS level, CAST(bad_ts AS VARCHAR) AS actual, '0' AS expect, coalesce(bad_ts = 0, false) AS pass FROM det
