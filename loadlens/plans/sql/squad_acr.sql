-- Acute:chronic ratio of whole-squad weekly load.
sw AS (
  SELECT squad, metric, CAST(date_trunc('week', session_day) AS DATE) AS week_start, sum(value) AS load
  FROM observations WHERE value IS NOT NULL AND value >= 0 GROUP BY ALL
)
SELECT squad, metric, week_start, load, acute, chronic, ratio,
       CASE WHEN ratio > 1.3 THEN 'high_risk' WHEN ratio < 0.8 THEN 'low_load' ELSE 'normal' END AS zone
FROM (
  SELECT *, CASE WHEN chronic > 0 THEN acute / chronic END AS ratio FROM (
    SELECT *,
      list_reduce(list(load ORDER BY week_start) OVER w, lambda acc, x: CAST(0.0 AS DOUBLE) * acc + CAST(1.0 AS DOUBLE) * x) AS acute,
      list_reduce(list(load ORDER BY week_start) OVER w, lambda acc, x: CAST(0.5 AS DOUBLE) * acc + CAST(0.5 AS DOUBLE) * x) AS chronic,
      count(*) OVER (PARTITION BY squad, metric) AS n_weeks
    FROM sw
    WINDOW w AS (PARTITION BY squad, metric ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ) WHERE n_weeks >= 3
)
