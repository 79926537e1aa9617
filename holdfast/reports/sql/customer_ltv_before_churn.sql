SELECT
    c.account_id, first_churn_date,
    count(subscription_id) AS subscription_count,
    coalesce(
        sum(mrr_amount * greatest(date_diff('month', start_date, least(end_date, first_churn_date)), 0)), 0
    )::BIGINT AS revenue_before_churn
FROM $first_cancellations c
LEFT JOIN subscriptions s ON s.account_id = c.account_id AND start_date <= first_churn_date
WHERE c.account_id IN (SELECT account_id FROM accounts)
GROUP BY ALL
