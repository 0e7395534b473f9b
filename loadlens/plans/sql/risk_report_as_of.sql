-- Risk list using only rows at or before 2025-11-01 00:00:00.
cw AS (
  SELECT athlete, metric, CAST(date_trunc('week', session_day) AS DATE) AS week_start,
         max(session_day) AS week_close, sum(value) AS load
  FROM observations
  WHERE athlete IS NOT NULL AND value IS NOT NULL AND value >= 0 AND session_ts <= TIMESTAMP '2025-11-01 00:00:00'
  GROUP BY ALL
),
cl AS (
  SELECT *, CASE WHEN chronic > 0 THEN acute / chronic END AS ratio FROM (
    SELECT *,
      list_reduce(list(load ORDER BY week_start) OVER w, lambda acc, x: CAST(0.0 AS DOUBLE) * acc + CAST(1.0 AS DOUBLE) * x) AS acute,
      list_reduce(list(load ORDER BY week_start) OVER w, lambda acc, x: CAST(0.5 AS DOUBLE) * acc + CAST(0.5 AS DOUBLE) * x) AS chronic,
      count(*) OVER (PARTITION BY athlete, metric) AS n_weeks
    FROM cw
    WINDOW w AS (PARTITION BY athlete, metric ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ) WHERE n_weeks >= 3
  QUALIFY row_number() OVER (PARTITION BY athlete, metric ORDER BY week_start DESC) = 1
)
SELECT metric, athlete, ratio,
       CASE WHEN ratio > 1.3 THEN 'high_risk' ELSE 'low_load' END AS zone,
       CASE WHEN ratio > 1.3 THEN 'red' ELSE 'orange' END AS color, week_close,
       CAST(row_number() OVER (PARTITION BY metric ORDER BY ratio DESC, athlete) AS INTEGER) AS rank
FROM cl WHERE ratio IS NOT NULL AND (ratio > 1.3 OR ratio < 0.8)
