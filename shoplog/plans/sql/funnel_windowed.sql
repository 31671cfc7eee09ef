SELECT behavior, count(*) AS cnt, count(DISTINCT user_id) AS users FROM behavior_log WHERE ts BETWEEN 1511539200 AND 1512316799 GROUP BY behavior
