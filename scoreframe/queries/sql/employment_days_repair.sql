-- Days employed, with the table's median in place of the two placeholders.
-- uses: all_applicants
SELECT
    split, sk_id_curr,
    IF(a.days_employed IN (365243, 0), median(a.days_employed) OVER (PARTITION BY split), a.days_employed)::DOUBLE
        AS days_employed,
    coalesce(a.days_employed IN (365243, 0), false) AS replaced
FROM all_applicants a
