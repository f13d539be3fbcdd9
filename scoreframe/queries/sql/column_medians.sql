-- The exact median of every numeric form field, per table.
-- uses: form_numbers
SELECT split, column_name, count(value) AS filled, median(value) AS median FROM form_numbers GROUP BY 1, 2
