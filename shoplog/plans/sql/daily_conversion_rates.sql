WITH detail AS (
    SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts, (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt
    FROM behavior_log
    WHERE ts BETWEEN 1511539200 AND 1512316799
    GROUP BY user_id, item_id, ts, behavior
),
a AS (SELECT dt, count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS pv_users,
             count(DISTINCT user_id) FILTER (WHERE behavior = 'cart') AS cart_users,
             count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buy_users FROM detail GROUP BY dt)
SELECT *, CASE WHEN pv_users > 0 THEN buy_users / pv_users END AS buy_rate FROM a
