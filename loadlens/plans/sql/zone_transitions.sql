-- Weeks per zone and zone changes per athlete series.
z AS (
  SELECT *, CASE WHEN ratio > 1.3 THEN 'high_risk' WHEN ratio < 0.8 THEN 'low_load' ELSE 'normal' END AS zone
  FROM acr
)
SELECT athlete, metric,
       CAST(count(*) FILTER (WHERE zone = 'high_risk') AS BIGINT) AS weeks_high,
       CAST(count(*) FILTER (WHERE zone = 'low_load') AS BIGINT) AS weeks_low,
       CAST(count(*) FILTER (WHERE zone = 'normal') AS BIGINT) AS weeks_normal,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> zone) AS BIGINT) AS n_changes,
       arg_max(zone, week_start) AS last_zone
FROM (SELECT *, lag(zone) OVER (PARTITION BY athlete, metric ORDER BY week_start) AS prev FROM z)
GROUP BY athlete, metric
