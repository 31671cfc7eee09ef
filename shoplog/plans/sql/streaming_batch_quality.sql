SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS null_users,
       count(*) FILTER (WHERE ts IS NULL OR ts <= 0) AS bad_ts,
       count(*) FILTER (WHERE behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy')) AS unknown_behaviors,
       count(*) FILTER (WHERE ts IS NOT NULL AND NOT (ts BETWEEN 1511539200 AND 1512316799)) AS out_of_window
FROM late_events GROUP BY batch_id
