WITH detail AS (
    SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts, (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt
    FROM behavior_log
    WHERE ts BETWEEN 1511539200 AND 1512316799
    GROUP BY user_id, item_id, ts, behavior
),
w AS (SELECT behavior, count(*) AS c FROM behavior_log WHERE ts BETWEEN 1511539200 AND 1512316799 GROUP BY behavior),
d AS (SELECT behavior, count(*) AS c FROM detail GROUP BY behavior)
SELECT w.behavior, w.c AS windowed_cnt, d.c AS detail_cnt, w.c - d.c AS removed
FROM w JOIN d ON w.behavior IS NOT DISTINCT FROM d.behavior
