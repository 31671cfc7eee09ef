-- The share of users still without a purchase, by hours since they were first seen.
WITH users AS (
  SELECT min(ts) AS start_ts, min(ts) FILTER (behavior = 'buy') AS bought_ts FROM behavior_log
  WHERE ts BETWEEN 1511539200 AND 1512316799 AND user_id IS NOT NULL GROUP BY user_id
), ends AS (
  SELECT CAST((coalesce(bought_ts, 1512316799) - start_ts) // 3600 AS INTEGER) AS hours, bought_ts IS NOT NULL AS buyer FROM users
), steps AS (
  SELECT hours, (SELECT count(*) FROM ends o WHERE o.hours >= e.hours) AS at_risk, count(*) AS bought
  FROM ends e WHERE buyer GROUP BY hours
)
SELECT hours, at_risk, bought, product(1 - bought / at_risk) OVER (ORDER BY hours) AS not_bought FROM steps
