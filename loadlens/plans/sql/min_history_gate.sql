-- Observed weeks per athlete series against the 3-week gate.
SELECT athlete, metric, CAST(count(*) AS BIGINT) AS n_weeks, count(*) >= 3 AS eligible
FROM weeks GROUP BY ALL
