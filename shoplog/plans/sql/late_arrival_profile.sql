WITH l AS (
    SELECT (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt, CAST(floor(epoch_us(arrived_at) / 1000000) AS BIGINT) - ts AS lag FROM late_events WHERE ts IS NOT NULL
)
SELECT dt, count(*) AS rows, min(lag) AS min_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag < 0) AS early_rows, count(*) FILTER (WHERE lag > 86400) AS over_day_rows
FROM l GROUP BY dt
