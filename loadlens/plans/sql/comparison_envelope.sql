-- Padded peak per squad and metric.
SELECT squad, metric, peak, CASE WHEN peak > 0 THEN peak * 1.15 ELSE 1.0 END AS axis_max
FROM (
  SELECT squad, metric,
         max(greatest(0.0, coalesce(value, 0.0), coalesce(hist_mean + hist_std, 0.0),
                      coalesce(recent_mean + recent_std, 0.0))) AS peak
  FROM cmp GROUP BY ALL
)
