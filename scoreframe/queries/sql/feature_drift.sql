-- How each feature differs between the labelled and the new applicants, before missing values are filled in.
-- uses: form_numbers, form_texts, sparse_columns, prepared_features, all_applicants
WITH numbers AS (
    SELECT split, 'application' AS block, column_name AS feature,
        IF(column_name = 'days_employed' AND value IN (365243, 0), NULL, value) AS value
    FROM form_numbers
    UNION ALL
    SELECT split, block, feature, trained_value FROM prepared_features WHERE block != 'application'
),
shares AS (
    SELECT
        column_name, value,
        count(*) FILTER (split = 'train') / (SELECT count(*) FROM all_applicants WHERE split = 'train') AS train,
        count(*) FILTER (split = 'test') / (SELECT count(*) FROM all_applicants WHERE split = 'test') AS test
    FROM form_texts GROUP BY 1, 2
),
drift AS (
    SELECT
        block, feature,
        avg((value IS NULL)::INT) FILTER (split = 'train') AS train_missing_share,
        avg((value IS NULL)::INT) FILTER (split = 'test') AS test_missing_share,
        avg(value) FILTER (split = 'train') AS train_mean,
        avg(value) FILTER (split = 'test') AS test_mean,
        (test_mean - train_mean) / nullif(stddev_pop(value) FILTER (split = 'train'), 0) AS shift,
        NULL::DOUBLE AS moved_share
    FROM numbers GROUP BY 1, 2
    UNION ALL
    SELECT
        'application', column_name, sum(IF(value IS NULL, train, 0)), sum(IF(value IS NULL, test, 0)),
        NULL, NULL, NULL, 1 - sum(least(train, test))
    FROM shares GROUP BY 2
)
SELECT * FROM drift
WHERE block != 'application' OR feature IN (SELECT column_name FROM sparse_columns WHERE NOT dropped)
