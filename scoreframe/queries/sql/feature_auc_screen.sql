-- The ROC AUC of each numeric field and history count, from the mean ranks of the positives.
-- uses: form_numbers, applicant_history_counts
WITH cells AS (
    SELECT column_name AS feature, target, value FROM form_numbers WHERE split = 'train'
    UNION ALL
    SELECT feature, target, value
    FROM (SELECT * FROM applicant_history_counts JOIN application_train USING (sk_id_curr) WHERE split = 'train')
    UNPIVOT INCLUDE NULLS (value FOR feature IN (bureau_rows, previous_rows, pos_rows, card_rows, installment_rows))
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM cells
)
SELECT
    feature, count(value) FILTER (target = 1) AS positives, count(value) FILTER (target = 0) AS negatives,
    (sum(mean_rank) FILTER (target = 1 AND value IS NOT NULL) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY 1
