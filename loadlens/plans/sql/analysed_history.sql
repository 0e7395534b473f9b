-- Sessions of seasons 2024 and 2025 without excluded athletes (NULL athletes stay).
SELECT * FROM sessions
WHERE season IN (2024, 2025)
  AND (athlete IS NULL OR athlete NOT IN (SELECT athlete FROM exclusions WHERE athlete IS NOT NULL))
