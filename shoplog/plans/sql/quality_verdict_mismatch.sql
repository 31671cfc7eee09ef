WITH runs AS (SELECT DISTINCT ON (run_id) * FROM quality_reports),
j AS (SELECT run_id, run_ts, verdict, CAST(len(list_filter(checks, lambda c: c['level'] = 'HARD' AND c['pass'] = false)) AS BIGINT) AS hard_failures
      FROM runs WHERE checks IS NOT NULL)
SELECT run_id, run_ts, verdict, CASE WHEN hard_failures > 0 THEN 'FAIL' ELSE 'PASS' END AS expected, hard_failures
FROM j WHERE verdict IS NULL OR verdict <> (CASE WHEN hard_failures > 0 THEN 'FAIL' ELSE 'PASS' END)
