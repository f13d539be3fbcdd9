-- The catalogue of the stored history features.
-- uses: history_features
SELECT
    block, feature, count(*) AS applicants, count(value) AS filled,
    min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM history_features
GROUP BY 1, 2
