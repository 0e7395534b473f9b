-- Weeks outside the band with their streak length.
z AS (
  SELECT *, CASE WHEN ratio > 1.3 THEN 'high_risk' WHEN ratio < 0.8 THEN 'low_load' ELSE 'normal' END AS zone
  FROM acr
),
runs AS (
  SELECT *, sum(CASE WHEN prev IS NOT DISTINCT FROM zone THEN 0 ELSE 1 END)
              OVER (PARTITION BY athlete, metric ORDER BY week_start ROWS UNBOUNDED PRECEDING) AS run
  FROM (SELECT *, lag(zone) OVER (PARTITION BY athlete, metric ORDER BY week_start) AS prev FROM z)
)
SELECT athlete, metric, week_start, ratio, zone,
       CAST(row_number() OVER (PARTITION BY athlete, metric, run ORDER BY week_start) AS INTEGER) AS streak
FROM runs
QUALIFY ratio IS NOT NULL AND zone <> 'normal' AND week_no >= 3
