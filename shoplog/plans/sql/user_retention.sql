WITH detail AS (
  SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts,
         DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400) AS INTEGER) AS dt
  FROM behavior_log WHERE ts BETWEEN 1511539200 AND 1512316799
  GROUP BY user_id, item_id, behavior, ts
), days AS (
  SELECT DISTINCT user_id, dt FROM detail WHERE user_id IS NOT NULL
), firsts AS (
  SELECT user_id, min(dt) AS first_dt FROM days GROUP BY user_id
), cohorts AS (
  SELECT first_dt, count(*) AS cohort_users FROM firsts GROUP BY first_dt
)
SELECT first_dt, CAST(dt - first_dt AS INTEGER) AS day_no, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (first_dt) GROUP BY first_dt, dt, cohort_users
