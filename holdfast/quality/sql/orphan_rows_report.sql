WITH offending(child_table, row_id, missing_key) AS (
    SELECT 'subscriptions', subscription_id, account_id
    FROM subscriptions ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'support_tickets', ticket_id, account_id FROM support_tickets ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'churn_events', churn_event_id, account_id FROM churn_events ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'feature_usage', usage_id, subscription_id
    FROM feature_usage ANTI JOIN subscriptions USING (subscription_id)
)
SELECT *, if(missing_key IS NULL, 'null_key', 'no_parent') AS problem, count(*) AS row_count
FROM offending
GROUP BY ALL
