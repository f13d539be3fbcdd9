-- Per applicant: the count and means of their payments.
SELECT
    sk_id_curr,
    count(sk_id_prev)::DOUBLE AS inst_sk_id_prev,
    avg(num_instalment_version) AS inst_num_instalment_version,
    avg(num_instalment_number) AS inst_num_instalment_number,
    avg(days_instalment) AS inst_days_instalment,
    avg(days_entry_payment) AS inst_days_entry_payment,
    avg(IF(isnan(amt_instalment), NULL, amt_instalment)) AS inst_amt_instalment,
    avg(IF(isnan(amt_payment), NULL, amt_payment)) AS inst_amt_payment
FROM installments_payments
WHERE sk_id_curr IS NOT NULL
GROUP BY 1
