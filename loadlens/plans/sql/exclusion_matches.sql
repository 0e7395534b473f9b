-- Exact and near matches of each exclusion name.
SELECT e.athlete,
       CAST(coalesce(sum(CASE WHEN s.athlete = e.athlete THEN 1 END), 0) AS BIGINT) AS n_exact,
       CAST(coalesce(sum(CASE WHEN s.athlete <> e.athlete THEN 1 END), 0) AS BIGINT) AS n_variant
FROM (SELECT DISTINCT athlete FROM exclusions) e
LEFT JOIN sessions s
  ON strip_accents(upper(regexp_replace(s.athlete, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g')))
   = strip_accents(upper(regexp_replace(e.athlete, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g')))
GROUP BY e.athlete
