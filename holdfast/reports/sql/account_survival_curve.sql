WITH lives AS (
    SELECT
        plan_tier,
        min(churn_date) IS NOT NULL AS has_churned,
        (coalesce(min(churn_date), DATE '2024-12-31') - signup_date)::INTEGER AS duration
    FROM accounts a
    LEFT JOIN $cancellations c
        ON c.account_id = a.account_id AND churn_date BETWEEN signup_date AND DATE '2024-12-31'
    WHERE signup_date <= DATE '2024-12-31'
    GROUP BY a.account_id, plan_tier, signup_date
),
steps AS (
    SELECT
        s.plan_tier, s.duration AS tenure_days,
        count(*) AS at_risk, count(*) FILTER (l.has_churned AND l.duration = s.duration) AS churned
    FROM (SELECT DISTINCT plan_tier, duration FROM lives WHERE has_churned) s
    JOIN lives l ON l.plan_tier IS NOT DISTINCT FROM s.plan_tier AND l.duration >= s.duration
    GROUP BY 1, 2
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY plan_tier ORDER BY tenure_days) AS survival
FROM steps
