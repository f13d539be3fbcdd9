-- Every applicant's features, encoded with their own table's median and codes and with training's.
-- uses: all_applicants, form_numbers, form_texts, form_codes, column_medians, sparse_columns, history_features
WITH fields AS (
    SELECT
        split, sk_id_curr, column_name,
        coalesce(IF(column_name = 'days_employed' AND value IN (365243, 0), own.median, value), 0) AS own_value,
        coalesce(IF(column_name = 'days_employed' AND value IN (365243, 0), trained.median, value), 0) AS trained_value
    FROM form_numbers
    JOIN column_medians own USING (split, column_name)
    JOIN (SELECT column_name, median FROM column_medians WHERE split = 'train') trained USING (column_name)
    UNION ALL
    SELECT cell.split, sk_id_curr, cell.column_name, own.code, coalesce(trained.code, -1)
    FROM form_texts cell
    JOIN form_codes own
        ON own.split = cell.split AND own.column_name = cell.column_name AND own.value IS NOT DISTINCT FROM cell.value
    LEFT JOIN form_codes trained
        ON trained.split = 'train' AND trained.column_name = cell.column_name
        AND trained.value IS NOT DISTINCT FROM cell.value
),
names AS (SELECT list(DISTINCT {'block': block, 'feature': feature}) AS known FROM history_features)
SELECT split, sk_id_curr, 'application' AS block, column_name AS feature, own_value, trained_value
FROM fields
WHERE column_name IN (SELECT column_name FROM sparse_columns WHERE NOT dropped)
UNION ALL
SELECT split, sk_id_curr, block, feature, value, value
FROM (SELECT split, sk_id_curr, unnest((SELECT known FROM names), recursive := true) FROM all_applicants)
LEFT JOIN history_features USING (sk_id_curr, block, feature)
