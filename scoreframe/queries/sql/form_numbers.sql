-- One row per applicant and numeric form field, NaN having become null.
-- uses: all_applicants
SELECT split, sk_id_curr, target, column_name, IF(isnan(figure), NULL, figure) AS value
FROM (
    SELECT split, sk_id_curr, target, COLUMNS('^(cnt|amt|days|ext|region|years|own|living)_')::DOUBLE
    FROM all_applicants
)
UNPIVOT INCLUDE NULLS (figure FOR column_name IN (COLUMNS(* EXCLUDE (split, sk_id_curr, target))))
