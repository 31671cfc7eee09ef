SELECT * FROM behavior_log WHERE ts BETWEEN -62135596800 AND 253402271999
