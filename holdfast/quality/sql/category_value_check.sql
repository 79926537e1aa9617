WITH seen(table_name, column_name, bad_value, allowed) AS (
    SELECT 'accounts', 'plan_tier', plan_tier, ['Basic', 'Pro', 'Enterprise'] FROM accounts
    UNION ALL
    SELECT 'accounts', 'referral_source', referral_source, ['organic', 'ads', 'event', 'partner', 'other']
    FROM accounts
    UNION ALL
    SELECT 'subscriptions', 'plan_tier', plan_tier, ['Basic', 'Pro', 'Enterprise'] FROM subscriptions
    UNION ALL
    SELECT 'subscriptions', 'billing_frequency', billing_frequency, ['monthly', 'annual'] FROM subscriptions
    UNION ALL
    SELECT 'support_tickets', 'priority', priority, ['low', 'medium', 'high', 'urgent'] FROM support_tickets
    UNION ALL
    SELECT
        'churn_events', 'reason_code', reason_code,
        ['budget', 'competitor', 'features', 'pricing', 'support', 'unknown']
    FROM churn_events
)
SELECT
    table_name, column_name, bad_value,
    count(*) AS row_count,
    [v FOR v IN allowed IF lower(v) = lower(trim(bad_value, ' ')) AND strlen(bad_value) = len(bad_value)][1]
        AS suggestion
FROM seen
WHERE NOT list_contains(allowed, bad_value)
GROUP BY ALL
