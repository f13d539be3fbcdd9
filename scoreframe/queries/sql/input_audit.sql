-- The shape of each input, with its repeated, keyless and orphaned rows. Rows are compared as JSON.
WITH cells(table_name, row_key, content) AS (
    SELECT 'application_train', sk_id_curr, to_json(t) FROM application_train t
    UNION ALL SELECT 'application_test', sk_id_curr, to_json(t) FROM application_test t
    UNION ALL SELECT 'bureau', sk_id_curr, to_json(t) FROM bureau t
    UNION ALL SELECT 'bureau_balance', sk_id_bureau, to_json(t) FROM bureau_balance t
    UNION ALL SELECT 'previous_application', sk_id_curr, to_json(t) FROM previous_application t
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr, to_json(t) FROM pos_cash_balance t
    UNION ALL SELECT 'credit_card_balance', sk_id_curr, to_json(t) FROM credit_card_balance t
    UNION ALL SELECT 'installments_payments', sk_id_curr, to_json(t) FROM installments_payments t
),
per_key AS (
    SELECT
        table_name, row_key, count(*) AS size,
        count(DISTINCT replace(content::VARCHAR, '":NaN', '":null')) AS different,
        len(json_keys(any_value(content))) AS width,
        CASE
            WHEN table_name = 'bureau_balance' THEN row_key IN (SELECT sk_id_bureau FROM bureau)
            ELSE row_key IN (SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test)
        END AS known
    FROM cells
    GROUP BY 1, 2
)
SELECT
    table_name,
    sum(size)::BIGINT AS row_count,
    max(width)::INT AS column_count,
    sum(size - different)::BIGINT AS repeated_rows,
    coalesce(sum(size) FILTER (row_key IS NULL), 0)::BIGINT AS null_key_rows,
    count(row_key) AS distinct_keys,
    coalesce(max(size) FILTER (row_key IS NOT NULL), 0) AS max_key_rows,
    coalesce(sum(size) FILTER (row_key IS NOT NULL AND known IS NOT TRUE), 0)::BIGINT AS orphan_rows
FROM per_key
GROUP BY 1
