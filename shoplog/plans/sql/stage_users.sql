SELECT DISTINCT behavior, user_id FROM behavior_log WHERE ts BETWEEN 1511539200 AND 1512316799 AND behavior IN ('pv', 'cart', 'buy')
