-- Critical athletes per metric, ranked by ratio.
SELECT metric, athlete, ratio, zone,
       CASE zone WHEN 'high_risk' THEN 'red' ELSE 'orange' END AS color, week_close,
       CAST(row_number() OVER (PARTITION BY metric ORDER BY ratio DESC, athlete) AS INTEGER) AS rank
FROM latest WHERE ratio IS NOT NULL AND zone <> 'normal'
