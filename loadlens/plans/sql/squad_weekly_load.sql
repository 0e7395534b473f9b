-- Clean load per squad, metric and week.
SELECT squad, metric, CAST(date_trunc('week', session_day) AS DATE) AS week_start, sum(value) AS load,
       CAST(count(DISTINCT athlete) AS BIGINT) AS n_athletes, CAST(count(*) AS BIGINT) AS n_rows
FROM observations WHERE value IS NOT NULL AND value >= 0 GROUP BY ALL
