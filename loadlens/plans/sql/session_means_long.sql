-- Per squad, session athlete and metric: mean, value count, row count.
SELECT squad, athlete, metric, avg(value) AS value, CAST(count(value) AS BIGINT) AS n_values,
       CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT * FROM sess WHERE athlete IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR metric IN (
  distance_total, distance_over_16, distance_over_25, accel_distance,
  decel_distance, power_over_20, power_over_55))
GROUP BY ALL
