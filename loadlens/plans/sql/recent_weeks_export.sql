-- Last twelve weeks per series, rounded half to even, dated day-first.
SELECT athlete, metric,
       CAST(row_number() OVER (PARTITION BY athlete, metric ORDER BY week_start) AS INTEGER) AS week_no,
       strftime(week_close, '%d/%m/%Y') AS week_close_text,
       round_even(load * 100, 0) / 100 AS load, round_even(acute * 100, 0) / 100 AS acute,
       round_even(chronic * 100, 0) / 100 AS chronic, round_even(ratio * 100, 0) / 100 AS ratio
FROM (SELECT * FROM acr QUALIFY row_number() OVER (PARTITION BY athlete, metric ORDER BY week_start DESC) <= 12)
