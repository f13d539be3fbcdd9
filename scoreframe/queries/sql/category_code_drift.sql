-- The codes of the new applicants' categories beside those of training.
-- uses: form_codes
SELECT
    own.column_name, own.code AS test_code, own.value, coalesce(trained.code, -1) AS train_code,
    test_code = train_code AS agrees, own.applicants
FROM form_codes own
LEFT JOIN form_codes trained
    ON trained.split = 'train' AND trained.column_name = own.column_name
    AND trained.value IS NOT DISTINCT FROM own.value
WHERE own.split = 'test'
