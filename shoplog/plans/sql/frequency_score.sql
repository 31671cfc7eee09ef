WITH windowed AS (
    SELECT *, (DATE '1970-01-01' + CAST(floor((ts + 28800) / 86400.0) AS INTEGER)) AS dt FROM behavior_log WHERE ts BETWEEN 1511539200 AND 1512316799
),
rfm AS (
    SELECT user_id,
           CAST(date_diff('day', max(dt), (SELECT max(dt) FROM windowed)) AS INTEGER) AS recency_d,
           count(*) AS frequency,
           count(*) FILTER (WHERE behavior = 'buy') AS buy_cnt
    FROM windowed GROUP BY user_id
),
scored AS (
    SELECT *,
           CAST(ntile(5) OVER (ORDER BY recency_d, user_id NULLS FIRST) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY frequency DESC, user_id NULLS FIRST) AS INTEGER) AS f_score
    FROM rfm
),
segments AS (
    SELECT user_id, recency_d, frequency, buy_cnt, r_score, f_score,
           CASE WHEN r_score <= 2 AND f_score <= 2 THEN 'high_value_active'
                WHEN r_score <= 2 AND f_score >= 4 THEN 'churn_warning'
                WHEN buy_cnt > 0 THEN 'purchaser'
                ELSE 'silent_browser' END AS segment
    FROM scored
)
SELECT user_id, frequency, f_score FROM scored
