-- The usage rows that can be traced to an account.
SELECT account_id, u.*
FROM feature_usage u
JOIN subscriptions USING (subscription_id)
WHERE account_id IS NOT NULL
