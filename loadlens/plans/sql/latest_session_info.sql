-- Metadata of each squad's latest session from its lowest row_id.
SELECT squad, session_day,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(session_day)] AS weekday,
       shift_norm,
       CASE shift_norm WHEN 'M' THEN 'Mañana' WHEN 'T' THEN 'Tarde' ELSE shift END AS shift_label,
       match_day, row_id AS first_row_id
FROM sess QUALIFY row_number() OVER (PARTITION BY squad ORDER BY row_id) = 1
