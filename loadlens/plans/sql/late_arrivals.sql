-- Late rows per squad and arrival month.
SELECT squad, CAST(date_trunc('month', received_at) AS DATE) AS arrival_month, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE received_at > CAST(session_day AS TIMESTAMP) + INTERVAL 7 DAY) AS BIGINT) AS n_late,
       CAST(max(CASE WHEN received_at > CAST(session_day AS TIMESTAMP) + INTERVAL 7 DAY
                     THEN date_diff('day', session_day, CAST(received_at AS DATE)) END) AS INTEGER) AS max_delay_days
FROM sessions GROUP BY ALL
