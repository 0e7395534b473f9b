-- Workbook columns present in the headers whose cells are all NULL.
hdr AS (
  SELECT * FROM (VALUES ('fecha', 'Fecha'), ('atleta', 'Atleta'), ('turno', 'Turno'), ('md', 'MD')) t(column_name, header)
  UNION ALL SELECT sheet_column, source_header FROM metric_catalog WHERE sheet_column IS NOT NULL
),
prof AS (
  SELECT upload_id, count(*) AS n_rows,
         unnest(['fecha', 'atleta', 'turno', 'md', 'distancia_total', 'tot_16', 'dis_25', 'mts_acc_3',
                 'mts_dcc_3', 'pot_met_20_mts', 'pot_met_55_mts']) AS column_name,
         unnest([count(*) FILTER (WHERE fecha IS NULL), count(*) FILTER (WHERE atleta IS NULL),
                 count(*) FILTER (WHERE turno IS NULL), count(*) FILTER (WHERE md IS NULL),
                 count(*) FILTER (WHERE distancia_total IS NULL), count(*) FILTER (WHERE tot_16 IS NULL),
                 count(*) FILTER (WHERE dis_25 IS NULL), count(*) FILTER (WHERE mts_acc_3 IS NULL),
                 count(*) FILTER (WHERE mts_dcc_3 IS NULL), count(*) FILTER (WHERE pot_met_20_mts IS NULL),
                 count(*) FILTER (WHERE pot_met_55_mts IS NULL)]) AS nulls
  FROM sheet_rows GROUP BY upload_id
)
SELECT u.upload_id, h.column_name, CAST(coalesce(p.nulls, 0) AS BIGINT) AS null_count
FROM uploads u CROSS JOIN hdr h
LEFT JOIN prof p ON p.upload_id = u.upload_id AND p.column_name = h.column_name
WHERE u.channel = 'workbook' AND list_contains(u.headers, h.header)
  AND coalesce(p.nulls, 0) = coalesce(p.n_rows, 0)
