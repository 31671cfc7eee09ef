WITH events AS (
  SELECT user_id, item_id, behavior, ts FROM behavior_log
  WHERE ts BETWEEN 1511539200 AND 1512316799 AND user_id IS NOT NULL AND item_id IS NOT NULL
), bought AS (
  SELECT user_id, item_id, min(ts) AS bought_ts FROM events WHERE behavior = 'buy' GROUP BY user_id, item_id
), paths AS (
  SELECT user_id, item_id, bool_or(behavior = 'pv') AS viewed, bool_or(behavior = 'cart') AS carted,
         bool_or(behavior = 'fav') AS favourited
  FROM events JOIN bought USING (user_id, item_id) WHERE ts <= bought_ts GROUP BY user_id, item_id
)
SELECT viewed, carted, favourited, count(*) AS purchases, count(DISTINCT user_id) AS buyers
FROM paths GROUP BY viewed, carted, favourited
