-- Every outside credit with one digit per known state, currency and type.
WITH tagged AS (
    SELECT sk_id_bureau, sk_id_curr, ['1' || credit_active, '2' || credit_currency, '3' || credit_type] AS own
    FROM bureau
),
categories AS (
    SELECT list_sort(list(DISTINCT tag)) AS known FROM (SELECT unnest(own) AS tag FROM tagged) WHERE tag IS NOT NULL
)
SELECT
    sk_id_bureau, sk_id_curr,
    coalesce(array_to_string([list_contains(own, tag)::INT FOR tag IN known], ''), '') AS indicators
FROM (SELECT *, (SELECT known FROM categories) AS known FROM tagged)
