WITH detail AS (
  SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts,
         DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400) AS INTEGER) AS dt
  FROM behavior_log WHERE ts BETWEEN 1511539200 AND 1512316799
  GROUP BY user_id, item_id, behavior, ts
), steps AS (
  SELECT user_id, dt, ts - lag(ts) OVER (PARTITION BY user_id, dt ORDER BY ts) AS gap
  FROM detail WHERE user_id IS NOT NULL
)
SELECT user_id, dt, count(*) FILTER (gap IS NULL OR gap > 1800) AS sessions, count(*) AS events,
       count(*) / count(*) FILTER (gap IS NULL OR gap > 1800) AS events_per_session
FROM steps GROUP BY user_id, dt
