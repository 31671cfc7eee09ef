-- Rows that the stored detail and its merge with late events do not hold equally often.
WITH merged AS (
  SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts,
    DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER) AS dt
  FROM (
    SELECT user_id, item_id, category_id, behavior, ts FROM detail_prior
    UNION ALL SELECT user_id, item_id, category_id, behavior, ts FROM late_events WHERE ts BETWEEN 1511539200 AND 1512316799
  )
  GROUP BY user_id, item_id, ts, behavior
), sides AS (
  SELECT user_id, item_id, category_id, behavior, ts, dt, 1 AS before_rows, 0 AS after_rows FROM detail_prior
  UNION ALL SELECT user_id, item_id, category_id, behavior, ts, dt, 0, 1 FROM merged
)
SELECT user_id, item_id, category_id, behavior, ts, dt,
  CAST(sum(before_rows) AS BIGINT) AS before_rows, CAST(sum(after_rows) AS BIGINT) AS after_rows
FROM sides GROUP BY ALL HAVING sum(before_rows) <> sum(after_rows)
