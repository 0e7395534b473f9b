-- Session means in long form.
SELECT * FROM means
