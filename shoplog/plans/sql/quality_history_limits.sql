-- Reported counts beside the range expected from earlier runs of the same weekday.
WITH entries AS (
  SELECT DISTINCT run_id, run_ts, unnest(checks) AS c FROM quality_reports
), counts AS (
  SELECT run_id, c."check" AS "check", max(CAST(c.actual AS BIGINT)) AS actual, isodow(run_ts::TIMESTAMP) AS weekday
  FROM entries
  WHERE c."check" IN ('raw_rows', 'raw_users', 'detail_rows') AND regexp_full_match(c.actual, '[0-9]{1,18}')
  GROUP BY ALL
), middle AS (
  SELECT a.run_id, a."check", a.actual, a.weekday, count(h.actual) AS history_runs, median(h.actual) AS median
  FROM counts a LEFT JOIN counts h ON h."check" = a."check" AND h.weekday = a.weekday AND h.run_id < a.run_id
  GROUP BY ALL
), reach AS (
  SELECT m.run_id, m."check", m.actual, m.history_runs, m.median,
    greatest(3 * median(abs(h.actual - m.median)), 0.05 * m.median) AS reach
  FROM middle m LEFT JOIN counts h ON h."check" = m."check" AND h.weekday = m.weekday AND h.run_id < m.run_id
  GROUP BY m.run_id, m."check", m.actual, m.history_runs, m.median
)
SELECT run_id, "check", actual, history_runs, median - reach AS low, median + reach AS high,
  actual BETWEEN median - reach AND median + reach AS in_range
FROM reach
