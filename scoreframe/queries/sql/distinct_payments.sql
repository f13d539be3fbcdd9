-- Every distinct payment row with its number of copies.
SELECT
    * REPLACE (
        IF(isnan(amt_instalment), NULL, amt_instalment) AS amt_instalment,
        IF(isnan(amt_payment), NULL, amt_payment) AS amt_payment
    ),
    count(*) AS copies
FROM installments_payments
GROUP BY ALL
