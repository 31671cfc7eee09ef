WITH fun AS (
    SELECT coalesce(sum(cnt) FILTER (WHERE behavior = 'pv'), 0) AS pv,
           coalesce(sum(cnt) FILTER (WHERE behavior = 'cart'), 0) AS cart,
           coalesce(sum(cnt) FILTER (WHERE behavior = 'buy'), 0) AS buy,
           coalesce(sum(users) FILTER (WHERE behavior = 'buy'), 0) AS buy_users
    FROM (SELECT behavior, count(*) AS cnt, count(DISTINCT user_id) AS users FROM detail_prior GROUP BY behavior)
)
SELECT 'funnel_anchor' AS "check", 'HARD' AS level, CAST(CAST(buy AS VARCHAR) || ',' || CAST(buy_users AS VARCHAR) AS VARCHAR) AS actual, '2015839,672404' AS expect, coalesce(buy = 2015839 AND buy_users = 672404, false) AS pass FROM fun
