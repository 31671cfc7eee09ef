WITH runs AS (SELECT DISTINCT ON (run_id) * FROM quality_reports),
e AS (SELECT run_id, run_ts, verdict, unnest(checks) AS c FROM runs WHERE checks IS NOT NULL)
SELECT run_id, run_ts, verdict, c['check'] AS "check", c['level'] AS level, c['actual'] AS actual, c['expect'] AS expect, c['pass'] AS pass FROM e
