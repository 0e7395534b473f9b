-- Workbook rows with upload info, trimmed cells and the parsed session day.
SELECT *,
  CASE
    WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$')
      THEN CAST(try_strptime(substr(t, 1, 10), '%Y-%m-%d') AS DATE)
    WHEN regexp_matches(t, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
      THEN CAST(try_strptime(t, '%d/%m/%Y') AS DATE)
    WHEN regexp_matches(t, '^[0-9]+(\.0)?$')
      THEN CAST((CASE WHEN date_system = '1904' THEN DATE '1904-01-01' ELSE DATE '1899-12-30' END)
                + CAST(regexp_extract(t, '^([0-9]+)', 1) AS INTEGER) AS DATE)
  END AS day
FROM (
  SELECT s.*, u.squad, u.date_system,
         regexp_replace(s.fecha, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS t
  FROM sheet_rows s LEFT JOIN uploads u USING (upload_id)
)
