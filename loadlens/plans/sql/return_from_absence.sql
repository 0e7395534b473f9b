-- First weeks back after three or more calendar weeks without load, per person and metric.
person_weeks AS (
  SELECT person, metric, week_start, sum(load) AS load FROM weeks JOIN persons USING (athlete) GROUP BY ALL
),
averaged AS (
  SELECT *, list_reduce(list(load ORDER BY week_start) OVER w, lambda acc, x: CAST(0.5 AS DOUBLE) * acc + CAST(0.5 AS DOUBLE) * x) AS chronic,
         count(*) OVER (PARTITION BY person, metric) AS n_weeks
  FROM person_weeks
  WINDOW w AS (PARTITION BY person, metric ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
steps AS (
  SELECT person, metric, week_start AS return_week, load AS return_load,
         lag(week_start) OVER w AS last_week, lag(chronic) OVER w AS usual_load
  FROM averaged WHERE n_weeks >= 3 WINDOW w AS (PARTITION BY person, metric ORDER BY week_start)
)
SELECT person, metric, return_week, last_week, CAST((return_week - last_week) // 7 - 1 AS INTEGER) AS weeks_away,
       usual_load, return_load, CASE WHEN usual_load > 0 THEN return_load / usual_load END AS jump
FROM steps WHERE return_week - last_week >= 28
