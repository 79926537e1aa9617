WITH declared(model, column_name, tests) AS (
    VALUES
        ('stg_accounts', 'account_id', ['unique', 'not_null']),
        ('stg_subscriptions', 'subscription_id', ['unique', 'not_null']),
        ('stg_subscriptions', 'account_id', ['not_null', 'relationships']),
        ('stg_feature_usage', 'feature_usage_pk', ['unique', 'not_null']),
        ('stg_feature_usage', 'usage_id', ['not_null']),
        ('stg_feature_usage', 'subscription_id', ['not_null', 'relationships']),
        ('stg_support_tickets', 'ticket_id', ['unique', 'not_null']),
        ('stg_support_tickets', 'account_id', ['not_null', 'relationships']),
        ('stg_churn_events', 'churn_event_id', ['unique', 'not_null']),
        ('stg_churn_events', 'account_id', ['not_null', 'relationships'])
),
seen(model, column_name, v, has_parent) AS (
    SELECT 'stg_accounts', 'account_id', account_id, NULL FROM accounts
    UNION ALL
    SELECT 'stg_subscriptions', 'subscription_id', subscription_id, NULL FROM subscriptions
    UNION ALL
    SELECT 'stg_subscriptions', 'account_id', account_id, account_id IN (SELECT account_id FROM accounts)
    FROM subscriptions
    UNION ALL
    SELECT 'stg_feature_usage', 'feature_usage_pk', feature_usage_pk, NULL FROM $stg_feature_usage
    UNION ALL
    SELECT 'stg_feature_usage', 'usage_id', usage_id, NULL FROM feature_usage
    UNION ALL
    SELECT 'stg_feature_usage', 'subscription_id', subscription_id,
        subscription_id IN (SELECT subscription_id FROM subscriptions) FROM feature_usage
    UNION ALL
    SELECT 'stg_support_tickets', 'ticket_id', ticket_id, NULL FROM support_tickets
    UNION ALL
    SELECT 'stg_support_tickets', 'account_id', account_id, account_id IN (SELECT account_id FROM accounts)
    FROM support_tickets
    UNION ALL
    SELECT 'stg_churn_events', 'churn_event_id', churn_event_id, NULL FROM churn_events
    UNION ALL
    SELECT 'stg_churn_events', 'account_id', account_id, account_id IN (SELECT account_id FROM accounts)
    FROM churn_events
)
SELECT
    concat_ws('_', test, model, column_name) AS test_name, model, column_name, test,
    CASE test
        WHEN 'not_null' THEN coalesce(sum(n) FILTER (v IS NULL), 0)
        WHEN 'unique' THEN count(v) FILTER (n > 1)
        ELSE coalesce(sum(n) FILTER (v IS NOT NULL AND NOT has_parent), 0)
    END::BIGINT AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM (SELECT model, column_name, unnest(tests) AS test FROM declared)
LEFT JOIN (SELECT *, count(*) AS n FROM seen GROUP BY ALL) USING (model, column_name)
GROUP BY model, column_name, test
