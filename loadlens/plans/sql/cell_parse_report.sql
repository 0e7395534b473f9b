-- Per workbook and column, cells the typed ingest cannot read.
cells AS (
  SELECT upload_id, 'fecha' AS column_name, fecha AS cell, day IS NULL AS bad FROM sheet
  UNION ALL SELECT upload_id, 'distancia_total', distancia_total, NOT regexp_matches(regexp_replace(distancia_total, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'), '^-?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][-+]?[0-9]+)?$') FROM sheet
  UNION ALL SELECT upload_id, 'tot_16', tot_16, NOT regexp_matches(regexp_replace(tot_16, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'), '^-?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][-+]?[0-9]+)?$') FROM sheet
  UNION ALL SELECT upload_id, 'dis_25', dis_25, NOT regexp_matches(regexp_replace(dis_25, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'), '^-?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][-+]?[0-9]+)?$') FROM sheet
  UNION ALL SELECT upload_id, 'mts_acc_3', mts_acc_3, NOT regexp_matches(regexp_replace(mts_acc_3, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'), '^-?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][-+]?[0-9]+)?$') FROM sheet
  UNION ALL SELECT upload_id, 'mts_dcc_3', mts_dcc_3, NOT regexp_matches(regexp_replace(mts_dcc_3, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'), '^-?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][-+]?[0-9]+)?$') FROM sheet
  UNION ALL SELECT upload_id, 'pot_met_20_mts', pot_met_20_mts, NOT regexp_matches(regexp_replace(pot_met_20_mts, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'), '^-?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][-+]?[0-9]+)?$') FROM sheet
  UNION ALL SELECT upload_id, 'pot_met_55_mts', pot_met_55_mts, NOT regexp_matches(regexp_replace(pot_met_55_mts, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'), '^-?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][-+]?[0-9]+)?$') FROM sheet
)
SELECT upload_id, column_name, CAST(n_bad AS BIGINT) AS n_bad, CAST(n_cells AS BIGINT) AS n_cells, example FROM (
  SELECT upload_id, column_name,
         count(*) FILTER (WHERE bad OR regexp_replace(cell, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') = '') AS n_bad,
         count(*) AS n_cells,
         min(cell) FILTER (WHERE bad OR regexp_replace(cell, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') = '') AS example
  FROM cells WHERE cell IS NOT NULL GROUP BY ALL
) WHERE n_bad > 0
