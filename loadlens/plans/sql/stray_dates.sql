-- Sessions dated before 2000 or over 30 days after arrival.
SELECT row_id, athlete, squad, session_day, received_at FROM sessions
WHERE session_day < DATE '2000-01-01' OR session_day > CAST(received_at AS DATE) + 30
