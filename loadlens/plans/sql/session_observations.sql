-- Long session observations: one row per session row and metric, NULLs kept.
SELECT row_id, athlete, squad, session_day, session_ts, shift_norm, season, metric, value
FROM (SELECT * FROM sessions)
UNPIVOT INCLUDE NULLS (value FOR metric IN (
  distance_total, distance_over_16, distance_over_25, accel_distance,
  decel_distance, power_over_20, power_over_55))
