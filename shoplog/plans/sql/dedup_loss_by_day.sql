WITH detail AS (
    SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts, (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt
    FROM behavior_log
    WHERE ts BETWEEN 1511539200 AND 1512316799
    GROUP BY user_id, item_id, ts, behavior
),
w AS (SELECT (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt, count(*) AS c FROM behavior_log WHERE ts BETWEEN 1511539200 AND 1512316799 GROUP BY ALL),
d AS (SELECT dt, count(*) AS c FROM detail GROUP BY dt)
SELECT w.dt, w.c AS windowed_rows, d.c AS detail_rows, w.c - d.c AS removed, (w.c - d.c) / w.c AS removed_share
FROM w JOIN d USING (dt)
