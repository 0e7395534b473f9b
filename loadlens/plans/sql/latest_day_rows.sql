-- History rows on each squad's latest day.
SELECT h.* FROM hist h
JOIN (SELECT squad, max(session_day) AS d FROM hist GROUP BY squad) m
  ON h.squad = m.squad AND h.session_day = m.d
