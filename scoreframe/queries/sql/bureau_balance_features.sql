-- Per outside credit: its mean month, its number of months and the share of each status.
WITH months AS (SELECT * FROM bureau_balance WHERE sk_id_bureau IS NOT NULL),
statuses AS (SELECT list(DISTINCT status) AS known FROM bureau_balance WHERE status IS NOT NULL)
SELECT sk_id_bureau, 'avg_buro_months_balance' AS feature, avg(months_balance) AS value FROM months GROUP BY 1
UNION ALL
SELECT sk_id_bureau, 'avg_buro_buro_count', count(months_balance)::DOUBLE FROM months GROUP BY 1
UNION ALL
SELECT sk_id_bureau, 'avg_buro_buro_bal_status_' || category, avg((status IS NOT DISTINCT FROM category)::INT)
FROM (SELECT *, unnest((SELECT known FROM statuses)) AS category FROM months)
GROUP BY 1, 2
