WITH late_in AS (SELECT user_id, item_id, category_id, behavior, ts FROM late_events WHERE ts BETWEEN 1511539200 AND 1512316799),
merged AS (
    SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts, (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt
    FROM (SELECT user_id, item_id, category_id, behavior, ts FROM detail_prior UNION ALL SELECT * FROM late_in)
    GROUP BY user_id, item_id, ts, behavior
)
SELECT dt, count(DISTINCT user_id) AS dau, count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart, count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy FROM merged WHERE dt IN (SELECT (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) FROM late_in) GROUP BY dt
