-- Latest-session comparison rows with z-score, class, severity and rank.
SELECT squad, metric, athlete, value, hist_mean, hist_std, z, z_class,
       CASE WHEN z_class = 'no_history' THEN 0.5
            WHEN z_class IN ('overload', 'underload') THEN least((abs(z) - 1) / 0.8, 1.0)
            WHEN value > hist_mean THEN 0.65 + least(3 * r, 0.35)
            ELSE greatest(0.15, 0.45 - 2 * r) END AS severity,
       recent_mean, recent_std, n_recent,
       CAST(row_number() OVER (PARTITION BY squad, metric ORDER BY z DESC NULLS LAST, athlete) AS INTEGER) AS rank
FROM (
  SELECT *,
         CASE WHEN value IS NULL OR hist_mean IS NULL OR hist_std IS NULL OR hist_std = 0 THEN 'no_history'
              WHEN z > 1 THEN 'overload' WHEN z < -1 THEN 'underload' ELSE 'normal' END AS z_class,
         CASE WHEN hist_mean <> 0 THEN abs(value - hist_mean) / hist_mean ELSE 0.0 END AS r
  FROM (
    SELECT m.squad, m.metric, m.athlete, m.value, b.hist_mean, b.hist_std,
           CASE WHEN b.hist_std > 0 AND m.value IS NOT NULL AND b.hist_mean IS NOT NULL
                THEN (m.value - b.hist_mean) / b.hist_std END AS z,
           t.recent_mean, t.recent_std, coalesce(t.n_recent, 0) AS n_recent
    FROM means m
    LEFT JOIN baseline b USING (squad, athlete, metric)
    LEFT JOIN recent t USING (squad, athlete, metric)
  )
)
