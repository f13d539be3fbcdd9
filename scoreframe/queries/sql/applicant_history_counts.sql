-- How many rows with an id each history table holds for every applicant.
-- uses: all_applicants
SELECT
    split, sk_id_curr, bureau_rows, previous_rows, pos_rows, card_rows, installment_rows,
    list_count([bureau_rows, previous_rows, pos_rows, card_rows, installment_rows])::INT AS sources
FROM all_applicants
LEFT JOIN (SELECT sk_id_curr, count(sk_id_bureau) AS bureau_rows FROM bureau GROUP BY 1) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(sk_id_prev) AS previous_rows FROM previous_application GROUP BY 1)
    USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(sk_id_prev) AS pos_rows FROM pos_cash_balance GROUP BY 1) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(sk_id_prev) AS card_rows FROM credit_card_balance GROUP BY 1) USING (sk_id_curr)
LEFT JOIN (SELECT sk_id_curr, count(sk_id_prev) AS installment_rows FROM installments_payments GROUP BY 1)
    USING (sk_id_curr)
