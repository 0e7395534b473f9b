-- Severity per comparison row.
SELECT squad, metric, athlete, z_class, severity FROM cmp
