SELECT
    plan_tier,
    count(*) AS active_subscriptions,
    count(DISTINCT account_id) AS active_accounts,
    coalesce(sum(mrr_amount), 0)::BIGINT AS mrr
FROM (SELECT DISTINCT ON (subscription_id) * FROM subscription_extracts ORDER BY extract_date DESC)
WHERE end_date IS NULL AND NOT churn_flag
GROUP BY 1
