WITH of_account AS (SELECT account_id, count(DISTINCT usage_date) AS used_days FROM $account_usage GROUP BY 1)
SELECT
    subscription_id, account_id,
    count(DISTINCT usage_date) AS active_days,
    count(DISTINCT date_trunc('week', usage_date)) AS active_weeks,
    max(usage_date) AS last_usage_date,
    CASE WHEN account_id IS NOT NULL THEN coalesce(used_days, 0) END AS account_active_days
FROM subscriptions
LEFT JOIN feature_usage USING (subscription_id)
LEFT JOIN of_account USING (account_id)
GROUP BY ALL
