WITH gaps(rule, record_id, account_id, days_early) AS (
    SELECT 'start_before_signup', subscription_id, account_id, signup_date - start_date
    FROM subscriptions JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'end_before_start', subscription_id, account_id, start_date - end_date FROM subscriptions
    UNION ALL
    SELECT 'churn_before_signup', churn_event_id, account_id, signup_date - churn_date
    FROM churn_events JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'churn_before_subscription', churn_event_id, account_id, min(start_date - churn_date)
    FROM churn_events JOIN subscriptions USING (account_id)
    GROUP BY ALL
)
SELECT * FROM gaps WHERE days_early > 0
