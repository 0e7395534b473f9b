-- Latest week, zone and advice of the athlete with the most session rows.
chosen AS (
  SELECT athlete FROM sessions WHERE athlete IS NOT NULL
  GROUP BY athlete ORDER BY count(*) DESC, athlete DESC LIMIT 1
)
SELECT metric, week_start, week_close, load, acute, chronic, ratio, zone,
       CASE zone WHEN 'high_risk' THEN 'reduce load and recover' WHEN 'low_load' THEN 'build load progressively'
                 ELSE 'maintain load' END AS advice
FROM latest WHERE athlete IN (SELECT athlete FROM chosen)
