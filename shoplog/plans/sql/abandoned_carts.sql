WITH detail AS (
  SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts,
         DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400) AS INTEGER) AS dt
  FROM behavior_log WHERE ts BETWEEN 1511539200 AND 1512316799
  GROUP BY user_id, item_id, behavior, ts
), carts AS (
  SELECT user_id, item_id, max(ts) AS carted_ts FROM detail
  WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id
)
SELECT user_id, item_id, d.category_id, c.carted_ts
FROM carts c JOIN detail d USING (user_id, item_id)
WHERE d.behavior = 'cart' AND d.ts = c.carted_ts AND NOT EXISTS (
  SELECT 1 FROM detail b
  WHERE b.user_id = c.user_id AND b.item_id = c.item_id AND b.behavior = 'buy' AND b.ts >= c.carted_ts
)
