-- Observations usable in weekly sums.
SELECT row_id, metric, athlete, session_day, value
FROM observations WHERE value IS NOT NULL AND value >= 0
