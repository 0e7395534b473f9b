-- Daily loads per squad and day relative to the match.
labelled AS (
  SELECT squad, session_day, person, regexp_replace(upper(match_day), '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+', '', 'g') AS label, distance_total, distance_over_16,
         distance_over_25, accel_distance, decel_distance, power_over_20, power_over_55
  FROM sessions JOIN persons USING (athlete)
),
day_labels AS (
  SELECT squad, session_day, label AS match_day FROM labelled WHERE label <> '' GROUP BY squad, session_day, label
  QUALIFY row_number() OVER (PARTITION BY squad, session_day ORDER BY count(*) DESC, label) = 1
),
daily AS (
  SELECT squad, session_day, person, metric, sum(value) AS load
  FROM (SELECT * FROM labelled) UNPIVOT (value FOR metric IN (distance_total, distance_over_16, distance_over_25,
        accel_distance, decel_distance, power_over_20, power_over_55))
  WHERE value >= 0 GROUP BY ALL
),
profile AS (
  SELECT squad, metric, match_day, count(*) AS n, avg(load) AS mean_load, stddev_samp(load) AS std_load
  FROM daily JOIN day_labels USING (squad, session_day) GROUP BY ALL
)
SELECT p.squad, p.metric, p.match_day, p.n, p.mean_load, p.std_load, p.mean_load / nullif(m.mean_load, 0) AS match_share
FROM profile p LEFT JOIN (SELECT * FROM profile WHERE match_day = 'MD') m USING (squad, metric)
