SELECT (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt, behavior, count(*) AS cnt FROM behavior_log WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND ts BETWEEN -62135596800 AND 253402271999 GROUP BY ALL
