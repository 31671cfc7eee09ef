WITH runs AS (SELECT DISTINCT ON (run_id) * FROM quality_reports),
e AS (SELECT run_id, unnest(checks) AS c FROM runs WHERE checks IS NOT NULL),
f AS (SELECT c['check'] AS chk, run_id, coalesce(NOT c['pass'], false) AS failed FROM e),
g AS (SELECT *, row_number() OVER (PARTITION BY chk ORDER BY run_id) - row_number() OVER (PARTITION BY chk, failed ORDER BY run_id) AS island FROM f),
s AS (SELECT chk, max(n) AS longest FROM (SELECT chk, island, count(*) AS n FROM g WHERE failed GROUP BY ALL) GROUP BY chk)
SELECT f.chk AS "check", count(*) AS runs, count(*) FILTER (WHERE failed) AS failures, coalesce(max(s.longest), 0)::BIGINT AS longest_streak,
       max(run_id) FILTER (WHERE failed) AS last_failed_run_id
FROM f LEFT JOIN s USING (chk) GROUP BY f.chk
