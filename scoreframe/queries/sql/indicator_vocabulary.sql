-- Every history category with the feature that it becomes.
WITH cells(table_name, column_name, value, prefix) AS (
    SELECT 'bureau', 'credit_active', credit_active, 'ca__' FROM bureau
    UNION ALL SELECT 'bureau', 'credit_currency', credit_currency, 'cu__' FROM bureau
    UNION ALL SELECT 'bureau', 'credit_type', credit_type, 'ty__' FROM bureau
    UNION ALL SELECT 'bureau_balance', 'status', status, 'avg_buro_buro_bal_status_' FROM bureau_balance
    UNION ALL SELECT 'pos_cash_balance', 'name_contract_status', name_contract_status, '' FROM pos_cash_balance
    UNION ALL
    SELECT 'credit_card_balance', 'name_contract_status', name_contract_status, 'cc_bal_cc_bal_status__'
    FROM credit_card_balance
    UNION ALL
    SELECT 'previous_application', column_name, category, column_name || '_'
    FROM previous_application
    UNPIVOT (category FOR column_name IN (
        name_contract_type, name_contract_status, code_reject_reason, channel_type, loan_purpose,
        goods_category, yield_group
    ))
)
SELECT
    table_name, column_name, value,
    (row_number() OVER (PARTITION BY table_name, column_name ORDER BY value))::INT AS position,
    count(*) AS row_count,
    prefix || value AS feature,
    regexp_replace(prefix || value, '[^A-Za-z0-9_]', '', 'g') AS clean_name
FROM cells
WHERE value IS NOT NULL
GROUP BY table_name, column_name, value, prefix
