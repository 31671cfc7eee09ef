SELECT * FROM behavior_log WHERE behavior IN ('pv', 'cart', 'fav', 'buy')
