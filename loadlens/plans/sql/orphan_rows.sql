-- Rows whose upload has no metadata row.
SELECT upload_id, source, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT upload_id, 'device' AS source FROM gps_rows UNION ALL SELECT upload_id, 'workbook' FROM sheet_rows)
WHERE upload_id NOT IN (SELECT upload_id FROM uploads)
GROUP BY ALL
