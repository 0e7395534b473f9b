-- Latest ratio per person with re-sent rows counted once, beside the spellings on the plain risk list.
single AS (
  SELECT DISTINCT p.person, g.session_ts, g.squad, g.shift, g.match_day, g.drill, g.distance_total, g.distance_over_16,
         g.distance_over_25, g.accel_distance, g.decel_distance, g.power_over_20, g.power_over_55, g.device_id, g.notes
  FROM gps_rows g JOIN persons p USING (athlete) WHERE g.session_ts IS NOT NULL
),
person_weeks AS (
  SELECT person, metric, CAST(date_trunc('week', session_ts) AS DATE) AS week_start, CAST(max(session_ts) AS DATE) AS week_close, sum(value) AS load
  FROM (SELECT * FROM single) UNPIVOT (value FOR metric IN (distance_total, distance_over_16, distance_over_25,
        accel_distance, decel_distance, power_over_20, power_over_55))
  WHERE value >= 0 AND NOT isnan(value) GROUP BY ALL
),
person_latest AS (
  SELECT person, metric, max(week_close) AS week_close, arg_max(load, week_start) AS acute,
         list_reduce(list(load ORDER BY week_start), lambda acc, x: CAST(0.5 AS DOUBLE) * acc + CAST(0.5 AS DOUBLE) * x) AS chronic
  FROM person_weeks GROUP BY person, metric HAVING count(*) >= 3
),
rated AS (SELECT person, metric, week_close, CASE WHEN chronic > 0 THEN acute / chronic END AS ratio FROM person_latest),
listed AS (
  SELECT person, metric, list(athlete ORDER BY athlete) AS listed_as
  FROM latest JOIN persons USING (athlete) WHERE zone <> 'normal' GROUP BY person, metric
)
SELECT person, metric, ratio, CASE WHEN ratio > 1.3 THEN 'high_risk' WHEN ratio < 0.8 THEN 'low_load' ELSE 'normal' END AS zone,
       week_close, coalesce(listed_as, []) AS listed_as
FROM rated LEFT JOIN listed USING (person, metric)
WHERE ratio > 1.3 OR ratio < 0.8 OR listed_as IS NOT NULL
