WITH seen(model, column_name, value, account_id, must_be_unique, has_parent) AS (
    SELECT 'int_subscription_accounts', 'account_subscription_pk', account_subscription_pk, account_id, true,
        true FROM $int_subscription_accounts
    UNION ALL
    SELECT 'int_subscription_accounts', unnest(['account_id', 'subscription_id']),
        unnest([account_id, subscription_id]), account_id, false, true FROM $int_subscription_accounts
    UNION ALL
    SELECT 'int_features', 'feature_pk', feature_pk, NULL, true, true FROM $int_features
    UNION ALL
    SELECT unnest(['int_subscription_feature_usage', 'feature_usage_fct']), 'subscription_feature_usage_pk',
        subscription_feature_usage_pk, account_id, true, true FROM $feature_usage_fct
    UNION ALL
    SELECT 'int_subscription_feature_usage', 'subscription_id', subscription_id, account_id, false,
        subscription_id IN (SELECT subscription_id FROM subscriptions) FROM $feature_usage_fct
    UNION ALL
    SELECT 'int_subscription_feature_usage', 'feature_fk', feature_fk, account_id, false,
        feature_fk IN (SELECT feature_pk FROM $int_features) FROM $feature_usage_fct
    UNION ALL
    SELECT unnest(['int_account_support_tickets', 'support_tickets_fct']), 'account_id', account_id,
        account_id, true, true FROM $support_tickets_fct
    UNION ALL
    SELECT unnest(['int_account_churn_events', 'churn_events_fct']), 'account_id', account_id, account_id,
        true, true FROM $churn_events_fct
    UNION ALL
    SELECT 'account_dim', 'account_id', account_id, account_id, true, true FROM $account_dim
    UNION ALL
    SELECT 'subscription_dim', 'subscription_id', subscription_id, NULL, true, true FROM $subscription_dim
    UNION ALL
    SELECT 'revenue_fct', 'subscription_id', subscription_id, account_id, true, true FROM $revenue_fct
    UNION ALL
    SELECT 'account_activity_fct', 'account_date_pk', account_date_pk, account_id, true, true
    FROM $account_activity_fct
    UNION ALL
    SELECT 'account_activity_fct', 'account_id', account_id, account_id, false,
        account_id IN (SELECT account_id FROM $account_dim) FROM $account_activity_fct
),
judged AS (
    SELECT
        *,
        CASE
            WHEN value IS NULL THEN 'not_null'
            WHEN must_be_unique AND count(*) OVER (PARTITION BY model, column_name, value) > 1 THEN 'unique'
            WHEN NOT has_parent THEN 'relationships'
        END AS test
    FROM seen
)
SELECT
    concat_ws('_', test, model, column_name) AS test_name, model, column_name, test, value AS failing_value,
    account_id, count(*) AS row_count
FROM judged
WHERE test IS NOT NULL
GROUP BY ALL
