-- Weeks to which rows received from December 2025 on add at least one usable load.
received AS (
  SELECT athlete, metric, CAST(date_trunc('week', session_day) AS DATE) AS week_start, session_day, value,
         received_at >= TIMESTAMP '2025-12-01' AS is_new
  FROM (SELECT row_id, athlete, session_day, received_at, distance_total, distance_over_16, distance_over_25,
               accel_distance, decel_distance, power_over_20, power_over_55 FROM sessions WHERE athlete IS NOT NULL)
  UNPIVOT (value FOR metric IN (distance_total, distance_over_16, distance_over_25, accel_distance,
                                decel_distance, power_over_20, power_over_55))
  WHERE value >= 0
)
SELECT athlete, metric, week_start, max(session_day) AS week_close,
       sum(value) FILTER (NOT is_new) AS load_before, sum(value) AS load_after, CAST(count(*) FILTER (is_new) AS BIGINT) AS n_new
FROM received GROUP BY ALL HAVING count(*) FILTER (is_new) > 0
