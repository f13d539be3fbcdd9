-- One row per applicant and text form field.
-- uses: all_applicants
SELECT split, sk_id_curr, column_name, value
FROM all_applicants
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^(name|code|flag|occupation|organization|wall)_')))
