-- Statistics of the four latest prior rows per roster athlete and metric.
SELECT r.squad, r.athlete, m.metric, s.recent_mean, s.recent_std,
       CAST(coalesce(s.n_recent, 0) AS INTEGER) AS n_recent
FROM roster r
CROSS JOIN (SELECT unnest(['distance_total', 'distance_over_16', 'distance_over_25', 'accel_distance',
                           'decel_distance', 'power_over_20', 'power_over_55']) AS metric) m
LEFT JOIN (
  SELECT squad, athlete, metric, avg(value) AS recent_mean, stddev_samp(value) AS recent_std,
         count(*) AS n_recent
  FROM (
    SELECT * FROM prior
    QUALIFY row_number() OVER (PARTITION BY squad, athlete ORDER BY session_day DESC, row_id DESC) <= 4
  )
  UNPIVOT INCLUDE NULLS (value FOR metric IN (
    distance_total, distance_over_16, distance_over_25, accel_distance,
    decel_distance, power_over_20, power_over_55))
  GROUP BY ALL
) s ON s.squad = r.squad AND s.athlete = r.athlete AND s.metric = m.metric
