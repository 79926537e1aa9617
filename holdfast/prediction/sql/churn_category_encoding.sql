SELECT
    account_id,
    (
        SELECT (count(*) FILTER (churn_flag) + 1) / (count(churn_flag) + 2)
        FROM accounts
        WHERE industry IS NOT DISTINCT FROM a.industry AND signup_date < a.signup_date
    ) AS industry_code,
    (
        SELECT (count(*) FILTER (churn_flag) + 1) / (count(churn_flag) + 2)
        FROM accounts
        WHERE country IS NOT DISTINCT FROM a.country AND signup_date < a.signup_date
    ) AS country_code,
    (plan_tier IS NOT DISTINCT FROM 'Basic')::INTEGER AS tier_basic,
    (plan_tier IS NOT DISTINCT FROM 'Pro')::INTEGER AS tier_pro,
    (plan_tier IS NOT DISTINCT FROM 'Enterprise')::INTEGER AS tier_enterprise
FROM accounts a
