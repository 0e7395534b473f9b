-- Weekly clean load per athlete, metric and Monday week.
SELECT athlete, metric, CAST(date_trunc('week', session_day) AS DATE) AS week_start,
       max(session_day) AS week_close, sum(value) AS load, CAST(count(*) AS BIGINT) AS n_rows
FROM observations
WHERE athlete IS NOT NULL AND value IS NOT NULL AND value >= 0
GROUP BY ALL
