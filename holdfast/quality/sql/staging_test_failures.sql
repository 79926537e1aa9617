WITH own_keys(model, column_name, value) AS (
    SELECT 'stg_accounts', 'account_id', account_id FROM accounts
    UNION ALL
    SELECT 'stg_subscriptions', 'subscription_id', subscription_id FROM subscriptions
    UNION ALL
    SELECT 'stg_feature_usage', 'feature_usage_pk', feature_usage_pk FROM $stg_feature_usage
    UNION ALL
    SELECT 'stg_feature_usage', 'usage_id', usage_id FROM feature_usage WHERE usage_id IS NULL
    UNION ALL
    SELECT 'stg_support_tickets', 'ticket_id', ticket_id FROM support_tickets
    UNION ALL
    SELECT 'stg_churn_events', 'churn_event_id', churn_event_id FROM churn_events
),
dangling(model, column_name, value) AS (
    SELECT 'stg_subscriptions', 'account_id', account_id
    FROM subscriptions ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'stg_feature_usage', 'subscription_id', subscription_id
    FROM feature_usage ANTI JOIN subscriptions USING (subscription_id)
    UNION ALL
    SELECT 'stg_support_tickets', 'account_id', account_id
    FROM support_tickets ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'stg_churn_events', 'account_id', account_id
    FROM churn_events ANTI JOIN accounts USING (account_id)
),
failing AS (
    SELECT model, column_name, if(value IS NULL, 'not_null', 'unique') AS test, value, count(*) AS row_count
    FROM own_keys
    GROUP BY ALL
    HAVING value IS NULL OR row_count > 1
    UNION ALL
    SELECT model, column_name, if(value IS NULL, 'not_null', 'relationships'), value, count(*)
    FROM dangling
    GROUP BY ALL
)
SELECT concat_ws('_', test, model, column_name) AS test_name, * FROM failing
