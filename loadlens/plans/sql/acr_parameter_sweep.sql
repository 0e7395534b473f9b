-- Latest week and zone of every series under every parameter set.
sets AS (
  SELECT set_id, cutoff, low, high,
         2.0 / (greatest(round(acute_days / 7.0), 1.0) + 1.0) AS aa,
         2.0 / (greatest(round(chronic_days / 7.0), 1.0) + 1.0) AS ca,
         greatest(greatest(round(acute_days / 7.0), 1.0), greatest(round(chronic_days / 7.0), 1.0)) AS min_weeks
  FROM param_sets
),
set_weeks AS (
  SELECT s.set_id, o.athlete, o.metric, CAST(date_trunc('week', o.session_day) AS DATE) AS week_start,
         sum(o.value) AS load, any_value(s.aa) AS aa, any_value(s.ca) AS ca, any_value(s.min_weeks) AS min_weeks,
         any_value(s.low) AS low, any_value(s.high) AS high
  FROM observations o JOIN sets s ON s.cutoff IS NULL OR o.session_ts <= s.cutoff
  WHERE o.athlete IS NOT NULL AND o.value IS NOT NULL AND o.value >= 0
  GROUP BY s.set_id, o.athlete, o.metric, CAST(date_trunc('week', o.session_day) AS DATE)
),
set_acr AS (
  SELECT set_id, athlete, metric, week_start, load, low, high,
         list_reduce(list(load ORDER BY week_start) OVER w, lambda acc, x: (1.0 - aa) * acc + aa * x) AS acute,
         list_reduce(list(load ORDER BY week_start) OVER w, lambda acc, x: (1.0 - ca) * acc + ca * x) AS chronic,
         count(*) OVER (PARTITION BY set_id, athlete, metric) AS n_weeks, min_weeks
  FROM set_weeks
  WINDOW w AS (PARTITION BY set_id, athlete, metric ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT set_id, athlete, metric, week_start, ratio,
       CASE WHEN ratio > high THEN 'high_risk' WHEN ratio < low THEN 'low_load' ELSE 'normal' END AS zone
FROM (
  SELECT *, CASE WHEN chronic > 0 THEN acute / chronic END AS ratio FROM set_acr WHERE n_weeks >= min_weeks
  QUALIFY row_number() OVER (PARTITION BY set_id, athlete, metric ORDER BY week_start DESC) = 1
)
