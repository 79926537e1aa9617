SELECT
    industry, a.plan_tier,
    count(DISTINCT a.account_id) AS signed_up,
    count(DISTINCT s.account_id) AS subscribed,
    count(DISTINCT s.account_id) FILTER (NOT s.is_trial) AS paying,
    count(DISTINCT s.account_id) FILTER (NOT s.is_trial AND upgrade_flag) AS upgraded,
    count(DISTINCT s.account_id)
        FILTER (NOT s.is_trial AND upgrade_flag AND is_active) AS upgraded_and_active,
    upgraded / nullif(paying, 0) AS upgrade_rate
FROM accounts a
LEFT JOIN $valued_subscriptions s ON s.account_id = a.account_id
GROUP BY 1, 2
