-- Rows of each squad's latest day.
SELECT squad, row_id, session_day, athlete, shift, shift_norm FROM day_rows
