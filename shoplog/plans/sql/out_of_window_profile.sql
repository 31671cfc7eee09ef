WITH u AS (
    SELECT ts, (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt FROM behavior_log WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND ts BETWEEN -62135596800 AND 253402271999
)
SELECT count(*) FILTER (WHERE NOT (ts BETWEEN 1511539200 AND 1512316799)) AS events,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE NOT (ts BETWEEN 1511539200 AND 1512316799))) / count(*) END AS share,
       count(DISTINCT dt) FILTER (WHERE NOT (ts BETWEEN 1511539200 AND 1512316799)) AS days,
       min(dt) FILTER (WHERE NOT (ts BETWEEN 1511539200 AND 1512316799)) AS first_day,
       max(dt) FILTER (WHERE NOT (ts BETWEEN 1511539200 AND 1512316799)) AS last_day
FROM u
