-- Earlier same-shift rows of roster athletes.
SELECT squad, athlete, row_id, session_day, distance_total, distance_over_16, distance_over_25,
       accel_distance, decel_distance, power_over_20, power_over_55
FROM prior
