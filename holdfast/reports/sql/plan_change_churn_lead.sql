WITH taken AS (
    SELECT
        upgrade_flag, downgrade_flag,
        EXISTS (
            FROM $cancellations c
            WHERE c.account_id = s.account_id AND churn_date - start_date BETWEEN 1 AND 90
        )::INTEGER AS followed
    FROM subscriptions s
    WHERE account_id IS NOT NULL AND DATE '2024-12-31' - start_date >= 90
)
SELECT
    upgrade_flag, downgrade_flag,
    count(*) AS subscription_count,
    sum(followed)::BIGINT AS followed_by_churn,
    avg(followed) AS churn_rate,
    churn_rate / (SELECT nullif(avg(followed), 0) FROM taken) AS lift
FROM taken
GROUP BY 1, 2
