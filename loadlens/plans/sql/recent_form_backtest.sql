-- Every session day's values beside the athlete's four latest earlier rows in that session's shift.
uh AS (SELECT DISTINCT ON (row_id) * FROM hist),
day_sess AS (
  SELECT * FROM (
    SELECT *, CASE shift_norm WHEN 'T' THEN 2 WHEN 'M' THEN 1 ELSE 0 END AS p FROM uh
  ) QUALIFY p = max(p) OVER (PARTITION BY squad, session_day)
),
day_shift AS (SELECT squad, session_day, arg_min(shift_norm, row_id) AS shift_norm FROM day_sess GROUP BY ALL),
asked AS (SELECT DISTINCT squad, session_day, athlete FROM day_sess WHERE athlete IS NOT NULL),
four AS (
  SELECT a.squad, a.session_day AS as_of_day, a.athlete, h.* EXCLUDE (squad, session_day, athlete)
  FROM asked a JOIN day_shift s USING (squad, session_day)
  JOIN uh h ON h.squad = a.squad AND h.athlete = a.athlete AND h.shift_norm = s.shift_norm AND h.session_day < a.session_day
  QUALIFY row_number() OVER (PARTITION BY a.squad, a.session_day, a.athlete ORDER BY h.session_day DESC, h.row_id DESC) <= 4
),
recent_rows AS (
  SELECT squad, as_of_day, athlete, metric, avg(value) AS recent_mean, stddev_samp(value) AS recent_std, count(*) AS n
  FROM four UNPIVOT INCLUDE NULLS (value FOR metric IN (
    distance_total, distance_over_16, distance_over_25, accel_distance,
    decel_distance, power_over_20, power_over_55))
  GROUP BY ALL
),
day_values AS (
  SELECT squad, session_day AS as_of_day, athlete, metric, avg(value) AS value
  FROM (SELECT * FROM day_sess WHERE athlete IS NOT NULL)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (
    distance_total, distance_over_16, distance_over_25, accel_distance,
    decel_distance, power_over_20, power_over_55))
  GROUP BY ALL
)
SELECT squad, as_of_day, metric, athlete, value, recent_mean, recent_std, CAST(coalesce(n, 0) AS INTEGER) AS n_recent,
       CASE WHEN value IS NULL OR recent_mean IS NULL OR recent_std IS NULL THEN NULL
            WHEN value > recent_mean + recent_std THEN 'above'
            WHEN value < recent_mean - recent_std OR value < 0 THEN 'below' ELSE 'inside' END AS position
FROM day_values LEFT JOIN recent_rows USING (squad, as_of_day, athlete, metric)
