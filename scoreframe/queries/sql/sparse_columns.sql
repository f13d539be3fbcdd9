-- How much of each form field is missing among the labelled applicants.
-- uses: form_numbers, form_texts
SELECT
    column_name, categorical, count(*) FILTER (absent) AS missing,
    missing / count(*) AS missing_share, 10 * missing > 4 * count(*) AS dropped
FROM (
    SELECT split, column_name, false AS categorical, value IS NULL AS absent FROM form_numbers
    UNION ALL
    SELECT split, column_name, true, value IS NULL FROM form_texts
)
WHERE split = 'train'
GROUP BY 1, 2
