WITH detail AS (
  SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts,
         DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400) AS INTEGER) AS dt
  FROM behavior_log WHERE ts BETWEEN 1511539200 AND 1512316799
  GROUP BY user_id, item_id, behavior, ts
), ranked AS (
  SELECT user_id, category_id,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category_id) AS place
  FROM detail WHERE category_id IS NOT NULL GROUP BY user_id, category_id
), favourites AS (
  SELECT user_id, category_id AS top_category_id FROM ranked WHERE place = 1
)
SELECT user_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS active_days, count(*) AS events,
       count(*) FILTER (behavior = 'buy') AS buys, count(DISTINCT item_id) AS items, any_value(top_category_id) AS top_category_id
FROM detail LEFT JOIN favourites USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id
