SELECT user_id, item_id, min(category_id) AS category_id, behavior, ts FROM behavior_log GROUP BY user_id, item_id, ts, behavior
