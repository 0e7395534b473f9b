-- Afternoon rows of the latest day if any, else morning rows, else all.
SELECT * EXCLUDE (p) FROM (
  SELECT *, CASE shift_norm WHEN 'T' THEN 2 WHEN 'M' THEN 1 ELSE 0 END AS p FROM day_rows
) QUALIFY p = max(p) OVER (PARTITION BY squad)
