-- The attributes that the dashboard shows.
-- uses: all_applicants, employment_days_repair
SELECT
    split, sk_id_curr, code_gender AS gender, name_family_status AS family_status,
    abs(repaired.days_employed) AS days_employed,
    abs(IF(isnan(days_registration), NULL, days_registration)) AS days_registration,
    abs(round(days_birth / 365))::DOUBLE AS age
FROM all_applicants JOIN employment_days_repair repaired USING (split, sk_id_curr)
