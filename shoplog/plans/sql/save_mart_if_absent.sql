SELECT behavior, count(*) AS cnt, count(DISTINCT user_id) AS users FROM detail_prior GROUP BY behavior
