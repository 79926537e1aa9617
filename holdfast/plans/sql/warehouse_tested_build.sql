WITH RECURSIVE reads(model, inputs) AS (
    VALUES
        ('int_features', ['stg_feature_usage']),
        ('int_subscription_accounts', ['stg_accounts', 'stg_subscriptions']),
        ('int_account_support_tickets', ['stg_accounts', 'stg_support_tickets']),
        ('int_account_churn_events', ['stg_accounts', 'stg_churn_events']),
        ('int_subscription_feature_usage', ['stg_subscriptions', 'stg_feature_usage', 'int_features']),
        ('account_dim', ['stg_accounts']),
        ('subscription_dim', ['stg_subscriptions']),
        ('revenue_fct', ['int_subscription_accounts']),
        ('support_tickets_fct', ['int_account_support_tickets']),
        ('churn_events_fct', ['int_account_churn_events']),
        ('feature_usage_fct', ['int_subscription_feature_usage']),
        (
            'account_activity_fct',
            ['stg_accounts', 'stg_subscriptions', 'stg_feature_usage', 'stg_support_tickets',
            'stg_churn_events']
        )
),
ancestors(model, ancestor) AS (
    SELECT model, unnest(inputs) FROM reads
    UNION
    SELECT a.model, unnest(inputs) FROM ancestors a JOIN reads r ON r.model = a.ancestor
),
outcomes AS (
    SELECT model, count(*) FILTER (failures > 0) AS failed
    FROM $data_test_results
    GROUP BY 1
),
classified AS (
    SELECT
        *,
        model IN (SELECT a.model FROM ancestors a JOIN outcomes o ON o.model = a.ancestor WHERE o.failed > 0)
            AS is_skipped
    FROM outcomes
)
SELECT
    model,
    CASE left(model, 4) WHEN 'stg_' THEN 'staging' WHEN 'int_' THEN 'intermediate' ELSE 'analytics' END
        AS layer,
    CASE WHEN is_skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status,
    if(is_skipped, NULL, failed) AS failed_tests
FROM classified
