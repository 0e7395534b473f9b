-- Analysable and critical counts per catalogued default metric.
SELECT c.metric, CAST(coalesce(n_analysable, 0) AS BIGINT) AS n_analysable,
       CAST(coalesce(n_critical, 0) AS BIGINT) AS n_critical,
       CASE WHEN coalesce(n_analysable, 0) > 0 THEN 100.0 * n_critical / n_analysable ELSE 0.0 END AS pct_critical
FROM metric_catalog c
LEFT JOIN (
  SELECT metric, count(*) AS n_analysable,
         count(*) FILTER (WHERE ratio IS NOT NULL AND (ratio > 1.3 OR ratio < 0.8)) AS n_critical
  FROM latest GROUP BY metric
) l USING (metric)
WHERE c.default_order IS NOT NULL
