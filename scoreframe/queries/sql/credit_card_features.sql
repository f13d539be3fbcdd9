-- Per applicant: the count, means and status shares of their card statements.
WITH months AS (SELECT * FROM credit_card_balance WHERE sk_id_curr IS NOT NULL),
statuses AS (
    SELECT list(DISTINCT name_contract_status) AS known FROM credit_card_balance WHERE name_contract_status IS NOT NULL
)
SELECT sk_id_curr, 'cc_bal_sk_id_prev' AS feature, count(sk_id_prev)::DOUBLE AS value FROM months GROUP BY 1
UNION ALL
SELECT sk_id_curr, 'cc_bal_' || column_name, avg(IF(isnan(figure), NULL, figure))
FROM (SELECT sk_id_curr, COLUMNS('^(months|days|amt|cnt)_')::DOUBLE FROM months)
UNPIVOT INCLUDE NULLS (figure FOR column_name IN (COLUMNS(* EXCLUDE (sk_id_curr))))
GROUP BY 1, 2
UNION ALL
SELECT sk_id_curr, 'cc_bal_cc_bal_status__' || category, avg((name_contract_status IS NOT DISTINCT FROM category)::INT)
FROM (SELECT *, unnest((SELECT known FROM statuses)) AS category FROM months)
GROUP BY 1, 2
