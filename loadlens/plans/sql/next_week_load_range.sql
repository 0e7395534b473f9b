-- Loads x of one more week for which x / (0.5 * chronic + 0.5 * x) equals either limit of the band.
SELECT athlete, metric, week_start, load, chronic,
       CASE WHEN chronic > 0 THEN 0.4 * chronic / 0.6 END AS min_load,
       CASE WHEN chronic > 0 THEN 0.65 * chronic / 0.35 END AS max_load
FROM latest
