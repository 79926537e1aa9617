-- Usage, tickets and cancellations as one list; each kind leaves the others' columns null.
SELECT account_id, usage_date AS activity_date, u.*
FROM feature_usage u JOIN subscriptions USING (subscription_id)
UNION ALL BY NAME
SELECT submitted_at AS activity_date, * FROM support_tickets
UNION ALL BY NAME
SELECT churn_date AS activity_date, * FROM churn_events WHERE NOT is_reactivation
