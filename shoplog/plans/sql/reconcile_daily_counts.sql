WITH detail AS (
    SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts, (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt
    FROM behavior_log
    WHERE ts BETWEEN 1511539200 AND 1512316799
    GROUP BY user_id, item_id, ts, behavior
),
l AS (SELECT (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt, behavior, count(*) AS cnt FROM behavior_log WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND ts BETWEEN -62135596800 AND 253402271999 GROUP BY ALL),
r AS (SELECT dt, behavior, count(*) AS cnt FROM detail WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY ALL)
SELECT coalesce(l.dt, r.dt) AS dt, coalesce(l.behavior, r.behavior) AS behavior, l.cnt AS left_cnt, r.cnt AS right_cnt,
       coalesce(l.cnt, 0) - coalesce(r.cnt, 0) AS diff
FROM l FULL OUTER JOIN r ON l.dt = r.dt AND l.behavior = r.behavior
