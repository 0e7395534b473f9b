-- Athletes of each squad with three observed weeks or more, and how many left the band in that week.
sq_weeks AS (
  SELECT squad, athlete, metric, CAST(date_trunc('week', session_day) AS DATE) AS week_start, sum(value) AS load
  FROM observations WHERE athlete IS NOT NULL AND value IS NOT NULL AND value >= 0 GROUP BY ALL
),
judged AS (
  SELECT squad, metric, week_start, CASE WHEN chronic > 0 THEN load / chronic END AS ratio FROM (
    SELECT *, row_number() OVER w AS week_no,
      list_reduce(list(load ORDER BY week_start) OVER w, lambda acc, x: CAST(0.5 AS DOUBLE) * acc + CAST(0.5 AS DOUBLE) * x) AS chronic
    FROM sq_weeks
    WINDOW w AS (PARTITION BY squad, athlete, metric ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ) WHERE week_no >= 3
)
SELECT squad, metric, week_start, count(*) AS n_athletes, count(*) FILTER (ratio > 1.3) AS n_high,
       count(*) FILTER (ratio < 0.8) AS n_low, count(*) FILTER (ratio > 1.3 OR ratio < 0.8) / count(*) AS share_outside
FROM judged GROUP BY ALL
