-- The cut-off with the highest F1, and the highest such cut-off on a tie.
-- uses: threshold_counts
SELECT
    score_name, threshold, true_pos, false_pos, true_pos / (true_pos + false_pos) AS "precision",
    true_pos / defaulters AS recall, 2 * true_pos / (true_pos + false_pos + defaulters) AS f1
FROM (SELECT *, max(true_pos) OVER (PARTITION BY score_name) AS defaulters FROM threshold_counts)
WHERE defaulters > 0
QUALIFY row_number() OVER (PARTITION BY score_name ORDER BY f1 DESC, threshold DESC) = 1
