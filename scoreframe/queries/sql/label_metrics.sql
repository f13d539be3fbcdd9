-- Accuracy, precision, recall and F1 at the cut-off 0.5.
-- uses: outcome_counts
SELECT
    score_name, judged AS applicants, tp + fp AS flagged,
    (tp + tn) / greatest(judged, 1) AS accuracy,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM outcome_counts
