-- Last week of each eligible series.
SELECT * FROM latest
