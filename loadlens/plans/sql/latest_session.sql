-- Rows of each squad's latest session.
SELECT squad, row_id, athlete, shift_norm FROM sess
