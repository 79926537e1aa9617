WITH paying AS (
    SELECT account_id, sum(coalesce(mrr_amount, 0)) AS mrr FROM $valued_subscriptions WHERE is_active
    GROUP BY 1
),
lifetimes AS (
    SELECT account_id, date_diff('month', min(start_date), max(coalesce(end_date, DATE '2024-12-31')))
        AS lifetime
    FROM subscriptions
    WHERE start_date IS NOT NULL
    GROUP BY 1
)
SELECT
    plan_tier,
    count(lifetime) AS accounts_with_lifetime,
    sum(mrr) / count(mrr) AS arpu,
    avg(lifetime) AS avg_lifetime_months,
    arpu * avg_lifetime_months AS ltv
FROM accounts
LEFT JOIN paying USING (account_id)
LEFT JOIN lifetimes USING (account_id)
GROUP BY 1
