-- One row per labelled applicant and agency score, NaN having become null.
SELECT score_name, target, IF(isnan(figure), NULL, figure) AS score
FROM application_train UNPIVOT INCLUDE NULLS (figure FOR score_name IN (ext_risk_1, ext_risk_2, ext_risk_3))
