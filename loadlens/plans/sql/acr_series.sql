-- Weekly series with averages and ratio.
SELECT athlete, metric, week_start, week_close, load, acute, chronic, ratio FROM acr
