-- Pairs of folded names that one inserted, deleted or replaced character turns into each other.
spelt AS (
  SELECT regexp_replace(strip_accents(upper(regexp_replace(name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g'))), '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', ' ', 'g') AS folded, squad
  FROM (SELECT athlete AS name, squad FROM gps_rows
        UNION ALL SELECT s.atleta, u.squad FROM sheet_rows s LEFT JOIN uploads u USING (upload_id))
),
people AS (
  SELECT folded, count(*) AS n, coalesce(list(DISTINCT squad) FILTER (squad IS NOT NULL), []) AS squads
  FROM spelt WHERE folded <> '' GROUP BY folded
)
SELECT a.folded AS name_a, b.folded AS name_b, CAST(a.n AS BIGINT) AS n_a, CAST(b.n AS BIGINT) AS n_b,
       list_sort(list_intersect(a.squads, b.squads)) AS common_squads
FROM people a JOIN people b ON a.folded < b.folded AND abs(length(a.folded) - length(b.folded)) <= 1
WHERE (length(a.folded) = length(b.folded)
       AND len(list_filter(range(1, length(a.folded) + 1), lambda i: substr(a.folded, i, 1) <> substr(b.folded, i, 1))) = 1)
   OR (length(a.folded) <> length(b.folded) AND len(list_filter(range(1, greatest(length(a.folded), length(b.folded)) + 1), lambda i:
       (CASE WHEN length(a.folded) > length(b.folded) THEN substr(a.folded, 1, i - 1) || substr(a.folded, i + 1) ELSE substr(b.folded, 1, i - 1) || substr(b.folded, i + 1) END)
       = (CASE WHEN length(a.folded) > length(b.folded) THEN b.folded ELSE a.folded END))) > 0)
