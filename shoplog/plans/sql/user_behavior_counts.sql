SELECT user_id, count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart, count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy FROM behavior_log WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY user_id
