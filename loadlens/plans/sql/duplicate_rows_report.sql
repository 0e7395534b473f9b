-- Groups of export rows with identical content.
SELECT min(row_id) AS first_row_id, CAST(count(DISTINCT row_id) AS BIGINT) AS n_ids,
       CAST(count(*) AS BIGINT) AS n_rows, list_sort(list(DISTINCT upload_id)) AS uploads
FROM gps_rows
GROUP BY session_ts, athlete, squad, shift, match_day, drill, distance_total, distance_over_16,
         distance_over_25, accel_distance, decel_distance, power_over_20, power_over_55, device_id, notes
HAVING count(*) > 1
