WITH stages(behavior) AS (VALUES ('pv'), ('cart'), ('fav'), ('buy')),
u AS (SELECT behavior, count(DISTINCT user_id) AS users FROM behavior_log WHERE ts BETWEEN 1511539200 AND 1512316799 GROUP BY behavior),
j AS (SELECT s.behavior, coalesce(u.users, 0) AS users FROM stages s LEFT JOIN u USING (behavior)),
b AS (SELECT users AS base_users FROM j WHERE behavior = 'pv')
SELECT behavior, users, base_users,
       CASE WHEN base_users > 0 THEN users / base_users END AS rate,
       CASE WHEN base_users > 0 THEN printf('%.4f%%', (((2 * (users * 100) * 10000 + (base_users)) // (2 * (base_users))) / 10000.0)) END AS rate_pct
FROM j, b
