-- Rows, covered session days and unusable rows per received file.
dev AS (
  SELECT upload_id, 'device' AS channel, count(*) AS n_rows, min(CAST(session_ts AS DATE)) AS first_day,
         max(CAST(session_ts AS DATE)) AS last_day, count(*) FILTER (WHERE session_ts IS NULL) AS n_undated
  FROM gps_rows GROUP BY upload_id
),
wbk AS (
  SELECT upload_id, 'workbook' AS channel, count(*) AS n_rows, min(day) AS first_day, max(day) AS last_day,
         count(*) FILTER (WHERE day IS NULL) AS n_undated
  FROM sheet GROUP BY upload_id
)
SELECT u.upload_id, u.channel, u.squad, CAST(coalesce(f.n_rows, 0) AS BIGINT) AS n_rows, f.first_day, f.last_day,
       CAST(coalesce(f.n_undated, 0) AS BIGINT) AS n_undated
FROM uploads u LEFT JOIN (SELECT * FROM dev UNION ALL SELECT * FROM wbk) f
  ON f.upload_id = u.upload_id AND f.channel = u.channel
