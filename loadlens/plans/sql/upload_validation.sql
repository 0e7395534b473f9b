-- Missing and all-NULL required columns per workbook upload.
prof AS (
  SELECT upload_id, count(*) AS n_rows,
         count(*) FILTER (WHERE fecha IS NULL) AS n_fecha, count(*) FILTER (WHERE atleta IS NULL) AS n_atleta,
         count(*) FILTER (WHERE turno IS NULL) AS n_turno, count(*) FILTER (WHERE md IS NULL) AS n_md
  FROM sheet_rows GROUP BY upload_id
),
checks AS (
  SELECT u.upload_id, u.file_name, u.headers, coalesce(p.n_rows, 0) AS n_rows,
         unnest(['Fecha', 'Atleta', 'Turno', 'MD']) AS column_name,
         unnest([coalesce(n_fecha, 0), coalesce(n_atleta, 0), coalesce(n_turno, 0), coalesce(n_md, 0)]) AS nulls
  FROM uploads u LEFT JOIN prof p USING (upload_id) WHERE u.channel = 'workbook'
)
SELECT upload_id, file_name,
       CASE WHEN list_contains(headers, column_name) THEN 'all_null' ELSE 'missing' END AS kind,
       column_name,
       CAST(CASE WHEN list_contains(headers, column_name) THEN nulls END AS BIGINT) AS null_count,
       CAST(n_rows AS BIGINT) AS n_rows
FROM checks
WHERE NOT list_contains(headers, column_name) OR nulls = n_rows
