-- Folded names with at least two raw spellings.
SELECT folded, list_sort(list(DISTINCT name)) AS spellings, CAST(count(*) AS BIGINT) AS n_rows
FROM (
  SELECT name, regexp_replace(strip_accents(upper(regexp_replace(name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'))), '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', ' ', 'g') AS folded
  FROM (SELECT athlete AS name FROM gps_rows UNION ALL SELECT atleta FROM sheet_rows)
  WHERE name IS NOT NULL AND regexp_replace(name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') <> ''
)
GROUP BY folded HAVING count(DISTINCT name) >= 2
