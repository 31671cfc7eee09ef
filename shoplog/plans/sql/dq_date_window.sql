WITH det AS (
    SELECT count(*) AS rows, count(*) FILTER (WHERE ts IS NULL OR ts <= 0) AS bad_ts,
           min(dt) AS min_dt, max(dt) AS max_dt,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, ts, behavior FROM detail_prior)) AS dup
    FROM detail_prior
)
SELECT 'date_window' AS "check", 'HARD' AS level, CAST(strftime(min_dt, '%Y-%m-%d') || '~' || strftime(max_dt, '%Y-%m-%d') AS VARCHAR) AS actual, '2017-11-25~2017-12-03' AS expect, coalesce(min_dt >= DATE '2017-11-25' AND max_dt <= DATE '2017-12-03', false) AS pass FROM det
