-- The code of every category in each applicant table, by first appearance.
-- uses: form_texts
SELECT
    split, column_name,
    (row_number() OVER (PARTITION BY split, column_name ORDER BY min(sk_id_curr)) - 1)::INT AS code,
    value, min(sk_id_curr) AS first_id, count(*) AS applicants
FROM form_texts
GROUP BY split, column_name, value
