WITH declared(model, column_name, tests) AS (
    VALUES
        ('account_dim', 'account_id', ['unique', 'not_null']),
        ('subscription_dim', 'subscription_id', ['unique', 'not_null']),
        ('revenue_fct', 'subscription_id', ['unique', 'not_null']),
        ('churn_events_fct', 'account_id', ['unique', 'not_null']),
        ('support_tickets_fct', 'account_id', ['unique', 'not_null']),
        ('feature_usage_fct', 'subscription_feature_usage_pk', ['unique', 'not_null']),
        ('account_activity_fct', 'account_date_pk', ['unique', 'not_null']),
        ('account_activity_fct', 'account_id', ['not_null', 'relationships'])
),
seen(model, column_name, v, has_parent) AS (
    SELECT 'account_dim', 'account_id', account_id, NULL FROM $account_dim
    UNION ALL
    SELECT 'subscription_dim', 'subscription_id', subscription_id, NULL FROM $subscription_dim
    UNION ALL
    SELECT 'revenue_fct', 'subscription_id', subscription_id, NULL FROM $revenue_fct
    UNION ALL
    SELECT 'churn_events_fct', 'account_id', account_id, NULL FROM $churn_events_fct
    UNION ALL
    SELECT 'support_tickets_fct', 'account_id', account_id, NULL FROM $support_tickets_fct
    UNION ALL
    SELECT 'feature_usage_fct', 'subscription_feature_usage_pk', subscription_feature_usage_pk, NULL
    FROM $feature_usage_fct
    UNION ALL
    SELECT 'account_activity_fct', 'account_date_pk', account_date_pk, NULL FROM $account_activity_fct
    UNION ALL
    SELECT 'account_activity_fct', 'account_id', account_id,
        account_id IN (SELECT account_id FROM $account_dim) FROM $account_activity_fct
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
