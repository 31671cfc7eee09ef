SELECT count(*) AS events, count(DISTINCT user_id) AS users FROM behavior_log
