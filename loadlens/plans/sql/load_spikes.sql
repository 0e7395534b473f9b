-- Loads of more than ten times the median of their drill, with their share of the athlete's week.
used AS (
  SELECT o.row_id, o.metric, o.athlete, o.squad, o.session_day, s.drill, o.value
  FROM observations o JOIN sessions s USING (row_id) JOIN metric_catalog c USING (metric)
  WHERE c.default_order IS NOT NULL AND o.value >= 0
),
medians AS (SELECT metric, drill, median(value) AS typical FROM used WHERE value > 0 GROUP BY ALL)
SELECT u.row_id, u.metric, u.athlete, u.squad, u.session_day, u.drill, u.value, m.typical, u.value / w.load AS week_share
FROM used u JOIN medians m ON u.metric = m.metric AND u.drill IS NOT DISTINCT FROM m.drill
LEFT JOIN weeks w ON w.athlete = u.athlete AND w.metric = u.metric AND w.week_start = CAST(date_trunc('week', u.session_day) AS DATE)
WHERE u.value > 10 * m.typical
