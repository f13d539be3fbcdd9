-- The ROC AUC of each agency score.
-- uses: feature_auc_screen
SELECT feature AS score_name, positives, negatives, auc FROM feature_auc_screen WHERE starts_with(feature, 'ext_risk_')
