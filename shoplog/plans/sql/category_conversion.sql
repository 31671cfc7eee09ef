WITH detail AS (
    SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts, (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt
    FROM behavior_log
    WHERE ts BETWEEN 1511539200 AND 1512316799
    GROUP BY user_id, item_id, ts, behavior
),
cc AS (
    SELECT category_id, count(*) AS pv, count(*) FILTER (WHERE behavior = 'buy') AS buy
    FROM detail WHERE behavior IS NOT NULL GROUP BY category_id
)
SELECT category_id, pv, buy, (((2 * (buy) * 1000000 + (pv)) // (2 * (pv))) / 1000000.0) AS cvr FROM cc
