-- Every observed week of the athlete with the most session rows.
chosen AS (
  SELECT athlete FROM sessions WHERE athlete IS NOT NULL
  GROUP BY athlete ORDER BY count(*) DESC, athlete LIMIT 1
)
SELECT metric, week_start, week_close, load, acute, chronic, ratio,
       CASE WHEN ratio > 1.3 THEN 'high_risk' WHEN ratio < 0.8 THEN 'low_load' ELSE 'normal' END AS zone
FROM acr WHERE athlete IN (SELECT athlete FROM chosen)
