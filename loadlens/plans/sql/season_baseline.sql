-- Per squad, athlete, metric and season: count, mean and sample deviation.
SELECT squad, athlete, metric, season, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean,
       stddev_samp(value) AS std
FROM (SELECT * FROM hist WHERE athlete IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR metric IN (
  distance_total, distance_over_16, distance_over_25, accel_distance,
  decel_distance, power_over_20, power_over_55))
GROUP BY ALL
