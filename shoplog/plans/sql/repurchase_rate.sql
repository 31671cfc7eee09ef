WITH per_user AS (
    SELECT user_id, count(DISTINCT (item_id, ts)) AS buys
    FROM behavior_log
    WHERE ts BETWEEN 1511539200 AND 1512316799 AND behavior = 'buy' AND user_id IS NOT NULL
    GROUP BY user_id
)
SELECT count(*) AS buyers,
       count(*) FILTER (WHERE buys >= 2) AS repeat_buyers,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE buys >= 2)) / count(*) END AS repeat_share
FROM per_user
