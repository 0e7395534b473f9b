-- Latest-session athletes with metadata and metric means.
SELECT s.squad, s.athlete, i.session_day, i.weekday, i.shift_norm, i.shift_label, i.match_day,
       avg(distance_total) AS distance_total, avg(distance_over_16) AS distance_over_16,
       avg(distance_over_25) AS distance_over_25, avg(accel_distance) AS accel_distance,
       avg(decel_distance) AS decel_distance, avg(power_over_20) AS power_over_20,
       avg(power_over_55) AS power_over_55
FROM sess s JOIN info i USING (squad)
WHERE s.athlete IS NOT NULL
GROUP BY s.squad, s.athlete, i.session_day, i.weekday, i.shift_norm, i.shift_label, i.match_day
