-- Usable-load share per squad, season and metric.
SELECT squad, season, metric, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE value < 0) AS BIGINT) AS n_negative,
       CAST(count(*) FILTER (WHERE value = 0) AS BIGINT) AS n_zero,
       (count(*) - count(*) FILTER (WHERE value IS NULL) - count(*) FILTER (WHERE value < 0)) / count(*) AS valid_share
FROM observations GROUP BY ALL
