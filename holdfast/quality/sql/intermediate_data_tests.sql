WITH declared(model, column_name, tests) AS (
    VALUES
        ('int_subscription_accounts', 'account_subscription_pk', ['unique', 'not_null']),
        ('int_subscription_accounts', 'account_id', ['not_null']),
        ('int_subscription_accounts', 'subscription_id', ['not_null']),
        ('int_features', 'feature_pk', ['unique', 'not_null']),
        ('int_subscription_feature_usage', 'subscription_feature_usage_pk', ['unique', 'not_null']),
        ('int_subscription_feature_usage', 'subscription_id', ['not_null', 'relationships']),
        ('int_subscription_feature_usage', 'feature_fk', ['not_null', 'relationships']),
        ('int_account_support_tickets', 'account_id', ['unique', 'not_null']),
        ('int_account_churn_events', 'account_id', ['unique', 'not_null'])
),
seen(model, column_name, v, has_parent) AS (
    SELECT 'int_subscription_accounts', 'account_subscription_pk', account_subscription_pk, NULL
    FROM $int_subscription_accounts
    UNION ALL
    SELECT 'int_subscription_accounts', 'account_id', account_id, NULL FROM $int_subscription_accounts
    UNION ALL
    SELECT 'int_subscription_accounts', 'subscription_id', subscription_id, NULL
    FROM $int_subscription_accounts
    UNION ALL
    SELECT 'int_features', 'feature_pk', feature_pk, NULL FROM $int_features
    UNION ALL
    SELECT 'int_subscription_feature_usage', 'subscription_feature_usage_pk', subscription_feature_usage_pk,
        NULL FROM $feature_usage_fct
    UNION ALL
    SELECT 'int_subscription_feature_usage', 'subscription_id', subscription_id,
        subscription_id IN (SELECT subscription_id FROM subscriptions) FROM $feature_usage_fct
    UNION ALL
    SELECT 'int_subscription_feature_usage', 'feature_fk', feature_fk,
        feature_fk IN (SELECT feature_pk FROM $int_features) FROM $feature_usage_fct
    UNION ALL
    SELECT 'int_account_support_tickets', 'account_id', account_id, NULL FROM $support_tickets_fct
    UNION ALL
    SELECT 'int_account_churn_events', 'account_id', account_id, NULL FROM $churn_events_fct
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
