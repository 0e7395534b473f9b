-- Distinct named athletes of each latest session.
SELECT DISTINCT squad, athlete FROM sess WHERE athlete IS NOT NULL
