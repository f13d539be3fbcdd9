-- Every payment with the number of its applicant's payments that have a loan id.
SELECT
    * REPLACE (
        IF(isnan(amt_instalment), NULL, amt_instalment) AS amt_instalment,
        IF(isnan(amt_payment), NULL, amt_payment) AS amt_payment
    ),
    CASE WHEN sk_id_curr IS NOT NULL THEN count(sk_id_prev) OVER (PARTITION BY sk_id_curr) END AS applicant_rows
FROM installments_payments
