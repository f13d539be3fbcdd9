-- Per applicant: the count, means and category shares of their outside credits, and the means of
-- those credits' monthly summaries.
-- uses: bureau_balance_features
WITH credits AS (SELECT * FROM bureau WHERE sk_id_curr IS NOT NULL),
named AS (
    SELECT sk_id_curr, ['ca__' || credit_active, 'cu__' || credit_currency, 'ty__' || credit_type] AS own FROM bureau
),
categories AS (
    SELECT list(DISTINCT name) AS known FROM (SELECT unnest(own) AS name FROM named) WHERE name IS NOT NULL
)
SELECT sk_id_curr, 'sk_id_bureau' AS feature, count(sk_id_bureau)::DOUBLE AS value FROM credits GROUP BY 1
UNION ALL
SELECT sk_id_curr, feature, avg(IF(isnan(figure), NULL, figure))
FROM (SELECT sk_id_curr, COLUMNS('^(days|amt)_')::DOUBLE FROM credits)
UNPIVOT INCLUDE NULLS (figure FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
GROUP BY 1, 2
UNION ALL
SELECT sk_id_curr, feature, avg(list_contains(own, feature)::INT)
FROM (SELECT *, unnest((SELECT known FROM categories)) AS feature FROM named WHERE sk_id_curr IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT sk_id_curr, feature, avg(value)
FROM (
    SELECT sk_id_curr, sk_id_bureau, unnest((SELECT list(DISTINCT feature) FROM bureau_balance_features)) AS feature
    FROM credits
)
LEFT JOIN bureau_balance_features USING (sk_id_bureau, feature)
GROUP BY 1, 2
