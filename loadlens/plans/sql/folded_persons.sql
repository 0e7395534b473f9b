-- The person each typed athlete name stands for; names that fold to nothing are left out.
SELECT athlete, person FROM (
  SELECT athlete, regexp_replace(strip_accents(upper(regexp_replace(athlete, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'))), '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', ' ', 'g') AS person
  FROM (SELECT DISTINCT athlete FROM gps_rows)
) WHERE person <> ''
