WITH stored(table_name, id, second_id) AS (
    SELECT 'accounts', account_id, '' FROM accounts
    UNION ALL
    SELECT 'subscriptions', subscription_id, '' FROM subscriptions
    UNION ALL
    SELECT 'feature_usage', usage_id, subscription_id FROM feature_usage
    UNION ALL
    SELECT 'support_tickets', ticket_id, '' FROM support_tickets
    UNION ALL
    SELECT 'churn_events', churn_event_id, '' FROM churn_events
),
delivered AS (
    SELECT DISTINCT
        source_table AS table_name, f[1] AS id, if(source_table = 'feature_usage', f[2], '') AS second_id
    FROM $checked_lines
    WHERE is_good AND id IS NOT NULL AND second_id IS NOT NULL
),
merged AS (
    SELECT table_name, false AS is_delivered FROM stored ANTI JOIN delivered USING (table_name, id, second_id)
    UNION ALL
    SELECT table_name, true FROM delivered
)
SELECT
    table_name, count(is_delivered) AS row_count, count(*) FILTER (is_delivered) AS delivered_rows,
    (
        SELECT count(*) FROM $checked_lines
        WHERE is_good AND source_table = t.table_name
            AND (f[1] IS NULL OR source_table = 'feature_usage' AND f[2] IS NULL)
    ) AS keyless_rows
FROM unnest(['accounts', 'subscriptions', 'feature_usage', 'support_tickets', 'churn_events']) t(table_name)
LEFT JOIN merged USING (table_name)
GROUP BY 1
