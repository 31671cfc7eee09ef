WITH detail AS (
    SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts, (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt
    FROM behavior_log
    WHERE ts BETWEEN 1511539200 AND 1512316799
    GROUP BY user_id, item_id, ts, behavior
),
dash AS (
    SELECT dt, count(DISTINCT user_id) AS dau, count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart, count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy FROM detail GROUP BY dt
),
a AS (SELECT avg(pv) FILTER (WHERE dayofweek(dt) IN (0, 6)) AS weekend_avg,
             avg(pv) FILTER (WHERE dayofweek(dt) NOT IN (0, 6)) AS weekday_avg FROM dash)
SELECT weekend_avg, weekday_avg, CASE WHEN weekday_avg <> 0 THEN weekend_avg / weekday_avg - 1 END AS lift FROM a
