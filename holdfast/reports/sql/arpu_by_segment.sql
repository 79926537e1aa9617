SELECT
    a.plan_tier, industry,
    count(DISTINCT account_id) AS active_accounts,
    coalesce(sum(mrr_amount), 0)::BIGINT AS mrr,
    mrr / active_accounts AS arpu
FROM accounts a
JOIN $valued_subscriptions USING (account_id)
WHERE is_active
GROUP BY 1, 2
