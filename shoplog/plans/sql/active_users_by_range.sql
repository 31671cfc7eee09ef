-- Distinct users of every range of days in the business window.
WITH days AS (
  SELECT CAST(d AS DATE) AS dt FROM range(DATE '2017-11-25', DATE '2017-12-04', INTERVAL 1 DAY) t(d)
), events AS (
  SELECT DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400) AS INTEGER) AS dt, user_id, behavior FROM behavior_log
  WHERE ts BETWEEN 1511539200 AND 1512316799 AND user_id IS NOT NULL
)
SELECT a.dt AS first_dt, b.dt AS last_dt,
  count(DISTINCT user_id) AS users,
  count(DISTINCT user_id) FILTER (behavior = 'pv') AS pv_users,
  count(DISTINCT user_id) FILTER (behavior = 'cart') AS cart_users,
  count(DISTINCT user_id) FILTER (behavior = 'fav') AS fav_users,
  count(DISTINCT user_id) FILTER (behavior = 'buy') AS buy_users
FROM days a JOIN days b ON a.dt <= b.dt LEFT JOIN events e ON e.dt BETWEEN a.dt AND b.dt
GROUP BY ALL
