-- Row count of every product a dashboard refresh writes.
SELECT product, CAST(n_rows AS BIGINT) AS n_rows FROM (
  SELECT 'sessions' AS product, count(*) AS n_rows FROM sessions
  UNION ALL SELECT 'weekly', count(*) FROM acr
  UNION ALL SELECT 'latest_week', count(*) FROM latest
  UNION ALL SELECT 'risk_list', count(*) FROM latest WHERE ratio IS NOT NULL AND zone <> 'normal'
  UNION ALL SELECT 'summary', count(*) FROM metric_catalog WHERE default_order IS NOT NULL
  UNION ALL SELECT 'recent_weeks', count(*) FROM (
    SELECT * FROM acr QUALIFY row_number() OVER (PARTITION BY athlete, metric ORDER BY week_start DESC) <= 12
  )
  UNION ALL SELECT 'comparison', count(*) FROM cmp
)
