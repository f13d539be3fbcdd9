-- The ROC curve of each agency score, without points between two equal steps.
-- uses: threshold_counts
WITH points AS (
    SELECT score_name, true_pos, false_pos, threshold
    FROM threshold_counts
    WINDOW downward AS (PARTITION BY score_name ORDER BY threshold DESC)
    QUALIFY row_number() OVER downward = 1
        OR lead(positives) OVER downward IS DISTINCT FROM positives
        OR lead(negatives) OVER downward IS DISTINCT FROM negatives
    UNION ALL
    SELECT score_name, 0, 0, max(threshold) + 1 FROM threshold_counts GROUP BY 1
)
SELECT
    *,
    false_pos / nullif(max(false_pos) OVER (PARTITION BY score_name), 0) AS fpr,
    true_pos / nullif(max(true_pos) OVER (PARTITION BY score_name), 0) AS tpr
FROM points
