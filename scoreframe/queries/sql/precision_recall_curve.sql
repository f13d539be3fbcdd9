-- Precision and recall at every score down to the lowest positive, and the end point.
-- uses: agency_scores, threshold_counts
SELECT
    score_name, true_pos, false_pos, threshold,
    true_pos / (true_pos + false_pos) AS "precision", true_pos / max(true_pos) OVER each_score AS recall
FROM threshold_counts
WINDOW each_score AS (PARTITION BY score_name)
QUALIFY threshold >= min(threshold) FILTER (positives > 0) OVER each_score
UNION ALL
SELECT DISTINCT score_name, 0, 0, NULL::DOUBLE, 1, 0 FROM agency_scores
