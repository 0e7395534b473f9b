-- Greatest analysed season per squad and its row count.
SELECT squad, max(season) AS season, CAST(arg_max(n, season) AS BIGINT) AS n_rows
FROM (SELECT squad, season, count(*) AS n FROM hist GROUP BY ALL) GROUP BY squad
