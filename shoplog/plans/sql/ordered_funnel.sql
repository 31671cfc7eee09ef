-- Users who viewed, then carted, then bought within a day of the view.
WITH steps AS (
  SELECT DISTINCT user_id, ts, behavior FROM behavior_log
  WHERE ts BETWEEN 1511539200 AND 1512316799 AND user_id IS NOT NULL
), carts AS (
  SELECT c.user_id, c.ts, max(p.ts) AS view_ts
  FROM steps c JOIN steps p ON p.user_id = c.user_id AND p.ts BETWEEN c.ts - 86400 AND c.ts
  WHERE c.behavior = 'cart' AND p.behavior = 'pv' GROUP BY ALL
), counts AS (
  SELECT (SELECT count(DISTINCT user_id) FROM steps WHERE behavior = 'pv') AS pv,
    (SELECT count(DISTINCT user_id) FROM carts) AS cart,
    (SELECT count(DISTINCT b.user_id) FROM steps b JOIN carts c ON b.user_id = c.user_id
     AND b.behavior = 'buy' AND b.ts BETWEEN c.ts AND c.view_ts + 86400) AS buy
)
SELECT behavior, users, pv AS base_users, CASE WHEN pv > 0 THEN users / pv END AS rate
FROM counts, LATERAL (VALUES ('pv', pv), ('cart', cart), ('buy', buy)) stages(behavior, users)
