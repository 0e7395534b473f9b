-- Last observed week of every eligible athlete series, with zone.
SELECT athlete, metric, week_start, week_close, load, acute, chronic, ratio,
       CASE WHEN ratio > 1.3 THEN 'high_risk' WHEN ratio < 0.8 THEN 'low_load' ELSE 'normal' END AS zone
FROM acr
QUALIFY row_number() OVER (PARTITION BY athlete, metric ORDER BY week_start DESC) = 1
