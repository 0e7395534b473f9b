-- Roster athletes' earlier rows in the session's shift.
SELECT h.* FROM hist h JOIN info i
  ON h.squad = i.squad AND h.shift_norm = i.shift_norm AND h.session_day < i.session_day
WHERE EXISTS (SELECT 1 FROM roster r WHERE r.squad = h.squad AND r.athlete = h.athlete)
