SELECT
    grouping(industry) = 1 AS all_industries,
    grouping(country) = 1 AS all_countries,
    grouping(s.plan_tier) = 1 AS all_tiers,
    industry, country, s.plan_tier,
    count(*) AS subscription_count,
    count(DISTINCT account_id) AS account_count,
    coalesce(sum(mrr_amount) FILTER (is_active), 0)::BIGINT AS active_mrr,
    coalesce(sum(s.lifetime_value), 0)::BIGINT AS lifetime_value
FROM $valued_subscriptions s
JOIN accounts USING (account_id)
GROUP BY CUBE (industry, country, s.plan_tier)
HAVING count(*) > 0
