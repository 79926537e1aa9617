WITH classified AS (
    SELECT
        CASE
            WHEN account_id IN (SELECT account_id FROM churn_events WHERE is_reactivation) THEN 'reactivated'
            WHEN account_id IN (SELECT account_id FROM $cancellations) THEN 'churned'
            ELSE 'never_churned'
        END AS account_group,
        account_id IN (
            SELECT account_id
            FROM churn_events back
            JOIN $cancellations gone USING (account_id)
            WHERE back.is_reactivation AND gone.churn_date > back.churn_date
        ) AS left_again,
        (SELECT coalesce(sum(lifetime_value), 0) FROM $valued_subscriptions s
            WHERE s.account_id = a.account_id)
            AS worth
    FROM accounts a
)
SELECT
    account_group,
    count(*) AS account_count,
    count(*) FILTER (left_again) AS churned_again,
    sum(worth)::BIGINT AS total_lifetime_value,
    avg(worth) AS avg_lifetime_value
FROM classified
GROUP BY 1
