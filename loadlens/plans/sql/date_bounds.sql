-- First and last session day and the row count.
SELECT min(session_day) AS first_day, max(session_day) AS last_day, CAST(count(*) AS BIGINT) AS n_rows FROM sessions
