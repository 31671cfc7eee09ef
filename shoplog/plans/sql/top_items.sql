WITH detail AS (
    SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts
    FROM behavior_log
    WHERE ts BETWEEN 1511539200 AND 1512316799
    GROUP BY user_id, item_id, ts, behavior
),
items AS (
    SELECT item_id,
           count(*) FILTER (WHERE behavior = 'pv') AS views,
           count(*) FILTER (WHERE behavior = 'buy') AS purchases
    FROM detail WHERE behavior IS NOT NULL GROUP BY item_id
),
rated AS (
    SELECT item_id, views, purchases,
           CASE WHEN views > 0 THEN (((2 * purchases * 1000000 + views) // (2 * views)) / 1000000.0) END AS buy_per_view
    FROM items WHERE views >= 100
)
SELECT CAST(row_number() OVER (ORDER BY buy_per_view DESC NULLS LAST, item_id ASC NULLS LAST) AS INTEGER) AS rank,
       item_id, views, purchases, buy_per_view
FROM rated QUALIFY rank <= 100
