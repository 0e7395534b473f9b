-- Every week of every athlete series with 1- and 3-week averages, gated at 3 observed weeks.
SELECT athlete, metric, week_start, week_close, load, acute, chronic,
       CASE WHEN chronic > 0 THEN acute / chronic END AS ratio, week_no, n_weeks
FROM (
  SELECT *,
    list_reduce(list(load ORDER BY week_start) OVER w, lambda acc, x: CAST(0.0 AS DOUBLE) * acc + CAST(1.0 AS DOUBLE) * x) AS acute,
    list_reduce(list(load ORDER BY week_start) OVER w, lambda acc, x: CAST(0.5 AS DOUBLE) * acc + CAST(0.5 AS DOUBLE) * x) AS chronic,
    row_number() OVER w AS week_no,
    count(*) OVER (PARTITION BY athlete, metric) AS n_weeks
  FROM weeks
  WINDOW w AS (PARTITION BY athlete, metric ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
WHERE n_weeks >= 3
