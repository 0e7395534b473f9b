-- Clean session rows: one per row_id, dated, with shift code, season and NaN as NULL.
SELECT row_id, upload_id, session_ts, CAST(session_ts AS DATE) AS session_day,
       CAST(year(session_ts) AS INTEGER) AS season, athlete, squad, shift,
       CASE WHEN shift IS NULL THEN ''
            WHEN folded IN ('M', 'MANANA', 'AM') THEN 'M'
            WHEN folded IN ('T', 'TARDE', 'PM') THEN 'T'
            ELSE folded END AS shift_norm,
       match_day, drill,
       CASE WHEN isnan(distance_total) THEN NULL ELSE distance_total END AS distance_total,
       CASE WHEN isnan(distance_over_16) THEN NULL ELSE distance_over_16 END AS distance_over_16,
       CASE WHEN isnan(distance_over_25) THEN NULL ELSE distance_over_25 END AS distance_over_25,
       CASE WHEN isnan(accel_distance) THEN NULL ELSE accel_distance END AS accel_distance,
       CASE WHEN isnan(decel_distance) THEN NULL ELSE decel_distance END AS decel_distance,
       CASE WHEN isnan(power_over_20) THEN NULL ELSE power_over_20 END AS power_over_20,
       CASE WHEN isnan(power_over_55) THEN NULL ELSE power_over_55 END AS power_over_55,
       received_at
FROM (
  SELECT *, strip_accents(upper(regexp_replace(shift, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'))) AS folded
  FROM (SELECT DISTINCT ON (row_id) * FROM gps_rows WHERE session_ts IS NOT NULL)
)
