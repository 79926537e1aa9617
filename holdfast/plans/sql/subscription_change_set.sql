WITH latest AS (
    SELECT DISTINCT * EXCLUDE (extract_date)
    FROM subscription_extracts
    WHERE extract_date = (SELECT max(extract_date) FROM subscription_extracts)
),
was AS (SELECT subscription_id, mrr_amount AS old_mrr_amount, to_json(latest) AS old_row FROM latest),
now AS (SELECT subscription_id, mrr_amount AS new_mrr_amount, to_json(s) AS new_row FROM subscriptions s)
SELECT
    subscription_id,
    CASE WHEN old_row IS NULL THEN 'insert' WHEN new_row IS NULL THEN 'delete' ELSE 'update' END AS change,
    CASE WHEN change = 'update' THEN
        array_to_string([c FOR c IN json_keys(new_row) IF (old_row ->> c) IS DISTINCT FROM (new_row ->> c)],
            ',')
    END AS changed_columns,
    old_mrr_amount, new_mrr_amount
FROM was
FULL JOIN now USING (subscription_id)
WHERE old_row IS DISTINCT FROM new_row
