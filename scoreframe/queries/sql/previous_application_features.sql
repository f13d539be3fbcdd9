-- Per applicant: the count and means of their earlier applications, and the share of every category.
WITH applications AS (SELECT * FROM previous_application WHERE sk_id_curr IS NOT NULL),
hits AS (
    SELECT sk_id_curr, column_name || '_' || category AS feature, count(*) AS hits
    FROM previous_application
    UNPIVOT (category FOR column_name IN (
        name_contract_type, name_contract_status, code_reject_reason, channel_type, loan_purpose,
        goods_category, yield_group
    ))
    GROUP BY 1, 2
),
sizes AS (SELECT sk_id_curr, count(*) AS size FROM applications GROUP BY 1)
SELECT sk_id_curr, 'sk_id_prev' AS feature, count(sk_id_prev)::DOUBLE AS value FROM applications GROUP BY 1
UNION ALL
SELECT sk_id_curr, feature, avg(IF(isnan(figure), NULL, figure))
FROM (SELECT sk_id_curr, COLUMNS('^(days|amt|cnt)_')::DOUBLE FROM applications)
UNPIVOT INCLUDE NULLS (figure FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
GROUP BY 1, 2
UNION ALL
SELECT sk_id_curr, feature, coalesce(hits, 0) / size
FROM (SELECT *, unnest((SELECT list(DISTINCT feature) FROM hits)) AS feature FROM sizes)
LEFT JOIN hits USING (sk_id_curr, feature)
