-- The comparison as of every session day of each squad.
uh AS (SELECT DISTINCT ON (row_id) * FROM hist),
day_sess AS (
  SELECT * FROM (
    SELECT *, CASE shift_norm WHEN 'T' THEN 2 WHEN 'M' THEN 1 ELSE 0 END AS p FROM uh
  ) QUALIFY p = max(p) OVER (PARTITION BY squad, session_day)
),
day_means AS (
  SELECT squad, session_day, athlete, metric, avg(value) AS value
  FROM (SELECT * FROM day_sess WHERE athlete IS NOT NULL)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (
    distance_total, distance_over_16, distance_over_25, accel_distance,
    decel_distance, power_over_20, power_over_55))
  GROUP BY ALL
),
long_hist AS (
  SELECT squad, athlete, session_day, metric, value
  FROM (SELECT * FROM uh WHERE athlete IS NOT NULL)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (
    distance_total, distance_over_16, distance_over_25, accel_distance,
    decel_distance, power_over_20, power_over_55))
),
as_of_stats AS (
  SELECT m.squad, m.session_day, m.athlete, m.metric, any_value(m.value) AS value,
         avg(h.value) AS hist_mean, stddev_samp(h.value) AS hist_std
  FROM day_means m JOIN long_hist h
    ON h.squad = m.squad AND h.athlete = m.athlete AND h.metric = m.metric AND h.session_day <= m.session_day
  GROUP BY m.squad, m.session_day, m.athlete, m.metric
)
SELECT squad, session_day AS as_of_day, metric, athlete, value, hist_mean, hist_std, z,
       CASE WHEN value IS NULL OR hist_mean IS NULL OR hist_std IS NULL OR hist_std = 0 THEN 'no_history'
            WHEN z > 1 THEN 'overload' WHEN z < -1 THEN 'underload' ELSE 'normal' END AS z_class
FROM (
  SELECT *, CASE WHEN hist_std > 0 AND value IS NOT NULL AND hist_mean IS NOT NULL
                 THEN (value - hist_mean) / hist_std END AS z
  FROM as_of_stats
)
