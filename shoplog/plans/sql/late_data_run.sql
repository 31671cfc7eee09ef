-- Rows and events of the marts over the stored detail merged with late events, inside the window.
WITH detail AS (
  SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts, floor((ts + 28800) / 86400) AS dt
  FROM (
    SELECT user_id, item_id, category_id, behavior, ts FROM detail_prior
    UNION ALL SELECT user_id, item_id, category_id, behavior, ts FROM late_events
  )
  WHERE ts BETWEEN 1511539200 AND 1512316799
  GROUP BY user_id, item_id, ts, behavior
)
SELECT 'funnel' AS mart, (SELECT count(*) FROM (SELECT DISTINCT behavior FROM detail)) AS rows, count(*) AS events FROM detail
UNION ALL SELECT 'daily_dashboard', count(DISTINCT dt), count(*) FILTER (behavior IN ('pv', 'cart', 'fav', 'buy')) FROM detail
UNION ALL SELECT 'category_conversion', (SELECT count(*) FROM (SELECT DISTINCT category_id FROM detail WHERE behavior IS NOT NULL)),
  count(*) FILTER (behavior IS NOT NULL) FROM detail
