-- Every outside credit with the number and the mean of its months.
SELECT sk_id_bureau, sk_id_curr, credit_active, days_credit, avg_buro_buro_count, avg_buro_months_balance
FROM bureau
LEFT JOIN (
    SELECT sk_id_bureau, count(months_balance) AS avg_buro_buro_count, avg(months_balance) AS avg_buro_months_balance
    FROM bureau_balance
    GROUP BY 1
) USING (sk_id_bureau)
