SELECT * FROM behavior_log WHERE ts BETWEEN 1511539200 AND 1512316799
