-- The two repaired tables shadow the raw ones. This holds for sources whose other ids are unique.
WITH removed(model, raw_rows) AS (
    SELECT 'stg_feature_usage', count(*) FROM main.feature_usage
    UNION ALL SELECT 'stg_support_tickets', count(*) FROM main.support_tickets
),
latest_usage AS MATERIALIZED $feature_usage_dedupe_latest,
single_tickets AS MATERIALIZED (SELECT DISTINCT * FROM main.support_tickets),
repaired AS (
    WITH feature_usage AS (FROM latest_usage), support_tickets AS (FROM single_tickets),
    sizes(model, row_count, control_total) AS (
        FROM $warehouse_full_refresh
        UNION ALL SELECT 'stg_accounts', count(*), NULL FROM accounts
        UNION ALL SELECT 'stg_subscriptions', count(*), NULL FROM subscriptions
        UNION ALL SELECT 'stg_feature_usage', count(*), NULL FROM feature_usage
        UNION ALL SELECT 'stg_support_tickets', count(*), NULL FROM support_tickets
        UNION ALL SELECT 'stg_churn_events', count(*), NULL FROM churn_events
        UNION ALL SELECT 'int_features', count(*), NULL FROM $int_features
        UNION ALL SELECT 'int_subscription_accounts', count(*), NULL FROM $int_subscription_accounts
        UNION ALL SELECT 'int_subscription_feature_usage', count(*), NULL FROM $int_subscription_feature_usage
        UNION ALL SELECT 'int_account_support_tickets', count(*), NULL FROM $int_account_support_tickets
        UNION ALL SELECT 'int_account_churn_events', count(*), NULL FROM $int_account_churn_events
    )
    FROM sizes
    JOIN (SELECT model, sum(failures)::BIGINT AS failures FROM $data_test_results GROUP BY 1) USING (model)
)
SELECT
    model, if(failures > 0, 'warned', 'passed') AS status, failures, row_count,
    coalesce(raw_rows - row_count, 0) AS removed_rows, control_total
FROM repaired
LEFT JOIN removed USING (model)
