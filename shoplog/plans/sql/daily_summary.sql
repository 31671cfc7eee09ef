WITH windowed AS (
    SELECT *, (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt FROM behavior_log WHERE ts BETWEEN 1511539200 AND 1512316799
)
SELECT dt, count(DISTINCT user_id) AS dau, count(*) AS events, count(*) FILTER (WHERE behavior = 'buy') AS buys FROM windowed GROUP BY dt
