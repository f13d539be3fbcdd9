-- The bureau and previous-application features of each table's five smallest applicant ids.
-- uses: bureau_features, previous_application_features
SELECT * FROM (
    SELECT 'bureau' AS block, * FROM bureau_features
    UNION ALL
    SELECT 'previous', * FROM previous_application_features
)
QUALIFY dense_rank() OVER (PARTITION BY block ORDER BY sk_id_curr) <= 5
