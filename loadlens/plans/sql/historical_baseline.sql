-- Historical baseline per squad, athlete and metric.
SELECT * FROM baseline
