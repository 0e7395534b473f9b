-- One metadata row per squad.
SELECT * FROM info
