WITH detail AS (
    SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts, (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt
    FROM behavior_log
    WHERE ts BETWEEN 1511539200 AND 1512316799
    GROUP BY user_id, item_id, ts, behavior
)
SELECT category_id, count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart, count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy, count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers FROM detail GROUP BY category_id
