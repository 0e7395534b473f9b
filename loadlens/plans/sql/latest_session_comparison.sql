-- The latest-session comparison.
SELECT * FROM cmp
