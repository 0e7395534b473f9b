-- Weekly clean load per athlete.
SELECT athlete, metric, week_start, week_close, load, n_rows FROM weeks
