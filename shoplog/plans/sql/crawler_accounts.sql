-- Accounts with 1% of all events or more that are also active in their quietest hours.
WITH events AS (
  SELECT user_id, ((ts + 28800) // 3600) % 24 AS hour FROM behavior_log
  WHERE ts BETWEEN 1511539200 AND 1512316799 AND user_id IS NOT NULL
), busy AS (
  SELECT user_id, count(*) AS events FROM events GROUP BY user_id HAVING count(*) / (SELECT count(*) FROM events) >= 0.01
), hourly AS (
  SELECT b.user_id, b.events, h.hour, (SELECT count(*) FROM events e WHERE e.user_id = b.user_id AND e.hour = h.hour) AS n
  FROM busy b, range(24) h(hour)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n) AS place FROM hourly
), quiet AS (
  SELECT user_id, events, events / (SELECT count(*) FROM events) AS event_share, CAST(sum(n) FILTER (place <= 8) AS BIGINT) / events AS quiet_share
  FROM ranked GROUP BY user_id, events
)
SELECT * FROM quiet WHERE quiet_share >= 0.2
