WITH f AS (
    SELECT user_id, item_id, behavior, ts, arg_min(category_id, [epoch_us(arrived_at), CASE WHEN category_id IS NULL THEN 1 ELSE 0 END, category_id]) AS category_id
    FROM late_events WHERE ts BETWEEN 1511539200 AND 1512316799 GROUP BY user_id, item_id, ts, behavior
)
SELECT user_id, item_id, category_id, behavior, ts, (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt FROM f
WHERE NOT EXISTS (SELECT 1 FROM detail_prior p WHERE p.user_id IS NOT DISTINCT FROM f.user_id AND p.item_id IS NOT DISTINCT FROM f.item_id
                  AND p.ts IS NOT DISTINCT FROM f.ts AND p.behavior IS NOT DISTINCT FROM f.behavior)
