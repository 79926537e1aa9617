SELECT
    billing_frequency,
    count(*) AS subscription_count,
    count(*) FILTER (downgrade_flag) AS downgraded,
    downgraded / subscription_count AS downgrade_rate,
    count(DISTINCT account_id) AS account_count,
    count(DISTINCT account_id) FILTER (downgrade_flag) AS downgraded_accounts
FROM subscriptions
GROUP BY 1
