-- Raw shift spellings with their code and counts per source.
SELECT shift,
       CASE WHEN shift IS NULL THEN ''
            WHEN f IN ('M', 'MANANA', 'AM') THEN 'M' WHEN f IN ('T', 'TARDE', 'PM') THEN 'T' ELSE f END AS shift_norm,
       n_device, n_sheet
FROM (
  SELECT shift, strip_accents(upper(regexp_replace(shift, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'))) AS f,
         CAST(sum(d) AS BIGINT) AS n_device, CAST(sum(s) AS BIGINT) AS n_sheet
  FROM (SELECT shift, 1 AS d, 0 AS s FROM gps_rows UNION ALL SELECT turno, 0, 1 FROM sheet_rows)
  GROUP BY shift
)
