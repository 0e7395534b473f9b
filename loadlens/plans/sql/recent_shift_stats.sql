-- Recent same-shift statistics.
SELECT * FROM recent
