-- Historical and recent bands per comparison row.
SELECT squad, metric, athlete,
       CASE WHEN hist_mean IS NOT NULL AND hist_std IS NOT NULL THEN greatest(hist_mean - hist_std, 0.0) END AS hist_low,
       CASE WHEN hist_mean IS NOT NULL AND hist_std IS NOT NULL THEN hist_mean + hist_std END AS hist_high,
       CASE WHEN recent_mean IS NOT NULL AND recent_std IS NOT NULL THEN greatest(recent_mean - recent_std, 0.0) END AS recent_low,
       CASE WHEN recent_mean IS NOT NULL AND recent_std IS NOT NULL THEN recent_mean + recent_std END AS recent_high
FROM cmp
