SELECT *, CASE WHEN ts BETWEEN -62135596800 AND 253402271999 THEN (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) END AS dt FROM behavior_log
