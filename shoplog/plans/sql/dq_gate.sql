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
),
fun AS (
    SELECT coalesce(sum(cnt) FILTER (WHERE behavior = 'pv'), 0) AS pv,
           coalesce(sum(cnt) FILTER (WHERE behavior = 'cart'), 0) AS cart,
           coalesce(sum(cnt) FILTER (WHERE behavior = 'buy'), 0) AS buy,
           coalesce(sum(users) FILTER (WHERE behavior = 'buy'), 0) AS buy_users
    FROM (SELECT behavior, count(*) AS cnt, count(DISTINCT user_id) AS users FROM detail_prior GROUP BY behavior)
)
SELECT 'raw_rows' AS "check", 'HARD' AS level, CAST(rows AS VARCHAR) AS actual, '100150807' AS expect, coalesce(rows = 100150807, false) AS pass FROM raw
UNION ALL
SELECT 'raw_users' AS "check", 'SOFT' AS level, CAST(users AS VARCHAR) AS actual, '987994' AS expect, coalesce(users = 987994, false) AS pass FROM raw
UNION ALL
SELECT 'null_users' AS "check", 'HARD' AS level, CAST(null_users AS VARCHAR) AS actual, '0' AS expect, coalesce(null_users = 0, false) AS pass FROM raw
UNION ALL
SELECT 'raw_bad_ts' AS "check", 'SOFT' AS level, CAST(bad_ts AS VARCHAR) AS actual, '<500' AS expect, coalesce(bad_ts < 500, false) AS pass FROM raw
UNION ALL
SELECT 'behavior_enum' AS "check", 'HARD' AS level, CAST(bad_behavior AS VARCHAR) AS actual, '0' AS expect, coalesce(bad_behavior = 0, false) AS pass FROM raw
UNION ALL
SELECT 'detail_bad_ts' AS "check", 'HARD' AS level, CAST(bad_ts AS VARCHAR) AS actual, '0' AS expect, coalesce(bad_ts = 0, false) AS pass FROM det
UNION ALL
SELECT 'detail_rows' AS "check", 'HARD' AS level, CAST(rows AS VARCHAR) AS actual, '100095182' AS expect, coalesce(rows = 100095182, false) AS pass FROM det
UNION ALL
SELECT 'date_window' AS "check", 'HARD' AS level, CAST(strftime(min_dt, '%Y-%m-%d') || '~' || strftime(max_dt, '%Y-%m-%d') AS VARCHAR) AS actual, '2017-11-25~2017-12-03' AS expect, coalesce(min_dt >= DATE '2017-11-25' AND max_dt <= DATE '2017-12-03', false) AS pass FROM det
UNION ALL
SELECT 'duplicate_keys' AS "check", 'HARD' AS level, CAST(dup AS VARCHAR) AS actual, '0' AS expect, coalesce(dup = 0, false) AS pass FROM det
UNION ALL
SELECT 'cleaning_loss' AS "check", 'SOFT' AS level, CAST(CASE WHEN raw.rows > 0 THEN printf('%.4f%%', (((2 * ((raw.rows - det.rows) * 100) * 10000 + (raw.rows)) // (2 * (raw.rows))) / 10000.0)) END AS VARCHAR) AS actual, '<5%' AS expect, coalesce(1 - det.rows / raw.rows < 0.05, false) AS pass FROM raw, det
UNION ALL
SELECT 'funnel_anchor' AS "check", 'HARD' AS level, CAST(CAST(buy AS VARCHAR) || ',' || CAST(buy_users AS VARCHAR) AS VARCHAR) AS actual, '2015839,672404' AS expect, coalesce(buy = 2015839 AND buy_users = 672404, false) AS pass FROM fun
UNION ALL
SELECT 'funnel_monotonic' AS "check", 'SOFT' AS level, CAST(CAST(pv AS VARCHAR) || ',' || CAST(cart AS VARCHAR) || ',' || CAST(buy AS VARCHAR) AS VARCHAR) AS actual, 'pv>=cart,pv>=buy' AS expect, coalesce(pv >= cart AND pv >= buy, false) AS pass FROM fun
