-- All five history blocks, one row per applicant and feature.
-- uses: bureau_features, previous_application_features, pos_cash_features, credit_card_features, installment_features
SELECT 'bureau' AS block, * FROM bureau_features
UNION ALL
SELECT 'previous', * FROM previous_application_features
UNION ALL
SELECT 'pos', * FROM pos_cash_features
UNION ALL
SELECT 'card', * FROM credit_card_features
UNION ALL
SELECT 'installments', sk_id_curr, feature, value
FROM installment_features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
