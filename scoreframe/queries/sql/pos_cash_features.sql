-- Per applicant: the count, means and status shares of their shop and cash loan months.
WITH months AS (SELECT * FROM pos_cash_balance WHERE sk_id_curr IS NOT NULL),
statuses AS (
    SELECT list(DISTINCT name_contract_status) AS known
    FROM pos_cash_balance
    WHERE name_contract_status
        NOT IN ('sk_id_prev', 'months_balance', 'cnt_instalment', 'cnt_instalment_future', 'days_late')
)
SELECT sk_id_curr, 'sk_id_prev' AS feature, count(sk_id_prev)::DOUBLE AS value FROM months GROUP BY 1
UNION ALL
SELECT sk_id_curr, feature, avg(figure)
FROM months
UNPIVOT INCLUDE NULLS (figure FOR feature IN (months_balance, cnt_instalment, cnt_instalment_future, days_late))
GROUP BY 1, 2
UNION ALL
SELECT sk_id_curr, category, avg((name_contract_status IS NOT DISTINCT FROM category)::INT)
FROM (SELECT *, unnest((SELECT known FROM statuses)) AS category FROM months)
GROUP BY 1, 2
