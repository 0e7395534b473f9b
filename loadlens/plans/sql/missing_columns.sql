-- Required headers each upload lacks.
SELECT upload_id, channel, column_name, CAST(position AS INTEGER) AS position
FROM (
  SELECT upload_id, channel, headers,
         unnest(CASE channel WHEN 'workbook' THEN ['Fecha', 'Atleta', 'Turno', 'MD']
                             WHEN 'device' THEN ['timestamp', 'player', 'session', 'period', 'md_label'] END) AS column_name,
         unnest(CASE channel WHEN 'workbook' THEN [1, 2, 3, 4] WHEN 'device' THEN [1, 2, 3, 4, 5] END) AS position
  FROM uploads
)
WHERE NOT list_contains(headers, column_name)
