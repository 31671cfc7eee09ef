WITH l AS (SELECT user_id, item_id, ts, behavior, count(*) AS n FROM late_events WHERE ts BETWEEN 1511539200 AND 1512316799 GROUP BY ALL),
p AS (SELECT DISTINCT user_id, item_id, ts, behavior FROM detail_prior),
f AS (
    SELECT l.*, EXISTS (SELECT 1 FROM p WHERE p.user_id IS NOT DISTINCT FROM l.user_id AND p.item_id IS NOT DISTINCT FROM l.item_id
                        AND p.ts IS NOT DISTINCT FROM l.ts AND p.behavior IS NOT DISTINCT FROM l.behavior) AS held
    FROM l
)
SELECT (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt, sum(n)::BIGINT AS late_rows, count(*) FILTER (WHERE NOT held) AS new_keys, count(*) FILTER (WHERE held) AS resent_keys
FROM f GROUP BY ALL
