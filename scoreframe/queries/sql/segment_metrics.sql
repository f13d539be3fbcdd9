-- How ext_risk_2 performs within each gender, family status and age.
WITH members AS (
    SELECT dimension, coalesce(attribute, '(missing)') AS segment, target, score
    FROM (
        SELECT
            target, ext_risk_2 AS score, code_gender AS gender, name_family_status AS family_status,
            abs(round(days_birth / 365))::BIGINT::VARCHAR AS age
        FROM application_train
        WHERE NOT isnan(ext_risk_2)
    )
    UNPIVOT INCLUDE NULLS (attribute FOR dimension IN (gender, family_status, age))
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY dimension, segment ORDER BY score)
            + (count(*) OVER (PARTITION BY dimension, segment, score) - 1) / 2 AS mean_rank
    FROM members
)
SELECT
    dimension, segment, count(*) AS applicants, count(*) FILTER (target = 1) AS positives,
    count(*) FILTER (score > 0.5) AS flagged,
    count(*) FILTER (target = 1 AND score > 0.5) / greatest(flagged, 1) AS "precision",
    count(*) FILTER (target = 1 AND score > 0.5) / greatest(positives, 1) AS recall,
    (sum(mean_rank * target) - positives * (positives + 1) / 2) / nullif(positives * (applicants - positives), 0) AS auc
FROM ranked
GROUP BY 1, 2
