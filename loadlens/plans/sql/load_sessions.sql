-- The clean session table.
SELECT row_id, upload_id, session_ts, session_day, season, athlete, squad, shift, shift_norm,
       match_day, drill, distance_total, distance_over_16, distance_over_25, accel_distance,
       decel_distance, power_over_20, power_over_55
FROM sessions
