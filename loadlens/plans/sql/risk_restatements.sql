-- Weeks whose zone differs between all rows and those received within 14 days of the week's Monday.
judged AS (SELECT athlete, metric, week_start, ratio FROM acr WHERE week_no >= 3),
arrived AS (
  SELECT athlete, metric, CAST(date_trunc('week', session_day) AS DATE) AS week, received_at, value
  FROM (SELECT row_id, athlete, session_day, received_at, distance_total, distance_over_16, distance_over_25,
               accel_distance, decel_distance, power_over_20, power_over_55 FROM sessions WHERE athlete IS NOT NULL)
  UNPIVOT (value FOR metric IN (distance_total, distance_over_16, distance_over_25, accel_distance,
                                decel_distance, power_over_20, power_over_55))
  WHERE value >= 0
),
known AS (
  SELECT j.athlete, j.metric, j.week_start, a.week, sum(a.value) AS load
  FROM judged j JOIN arrived a ON a.athlete = j.athlete AND a.metric = j.metric
   AND a.week <= j.week_start AND a.received_at < j.week_start + INTERVAL 14 DAY
  GROUP BY ALL
),
folded AS (
  SELECT athlete, metric, week_start, max(week) AS last_week, count(*) AS n, arg_max(load, week) AS acute,
         list_reduce(list(load ORDER BY week), lambda acc, x: CAST(0.5 AS DOUBLE) * acc + CAST(0.5 AS DOUBLE) * x) AS chronic
  FROM known GROUP BY ALL
),
both_ratios AS (
  SELECT j.athlete, j.metric, j.week_start, j.ratio AS ratio_now, coalesce(f.last_week = j.week_start AND f.n >= 3, false) AS seen,
         CASE WHEN f.last_week = j.week_start AND f.n >= 3 AND f.chronic > 0 THEN f.acute / f.chronic END AS ratio_then
  FROM judged j LEFT JOIN folded f USING (athlete, metric, week_start)
),
zones AS (
  SELECT *, CASE WHEN NOT seen THEN 'none' WHEN ratio_then > 1.3 THEN 'high_risk' WHEN ratio_then < 0.8 THEN 'low_load' ELSE 'normal' END AS zone_then,
         CASE WHEN ratio_now > 1.3 THEN 'high_risk' WHEN ratio_now < 0.8 THEN 'low_load' ELSE 'normal' END AS zone_now
  FROM both_ratios
)
SELECT athlete, metric, week_start, ratio_then, ratio_now, zone_then, zone_now FROM zones WHERE zone_then <> zone_now
