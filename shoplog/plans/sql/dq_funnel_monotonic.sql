WITH fun AS (
    SELECT coalesce(sum(cnt) FILTER (WHERE behavior = 'pv'), 0) AS pv,
           coalesce(sum(cnt) FILTER (WHERE behavior = 'cart'), 0) AS cart,
           coalesce(sum(cnt) FILTER (WHERE behavior = 'buy'), 0) AS buy,
           coalesce(sum(users) FILTER (WHERE behavior = 'buy'), 0) AS buy_users
    FROM (SELECT behavior, count(*) AS cnt, count(DISTINCT user_id) AS users FROM detail_prior GROUP BY behavior)
)
SELECT 'funnel_monotonic' AS "check", 'SOFT' AS level, CAST(CAST(pv AS VARCHAR) || ',' || CAST(cart AS VARCHAR) || ',' || CAST(buy AS VARCHAR) AS VARCHAR) AS actual, 'pv>=cart,pv>=buy' AS expect, coalesce(pv >= cart AND pv >= buy, false) AS pass FROM fun
