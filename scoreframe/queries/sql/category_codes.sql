-- The codes of the labelled applicants' categories.
-- uses: form_codes
SELECT * EXCLUDE (split) FROM form_codes WHERE split = 'train'
