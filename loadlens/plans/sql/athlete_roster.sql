-- Distinct athletes with date range and squads.
SELECT athlete, min(session_day) AS first_day, max(session_day) AS last_day,
       CAST(count(*) AS BIGINT) AS n_rows, list_sort(list(DISTINCT squad)) AS squads
FROM sessions WHERE athlete IS NOT NULL GROUP BY athlete
