SELECT
    feature_name,
    count(DISTINCT a.account_id) AS adopting_accounts,
    adopting_accounts / (SELECT nullif(count(*), 0) FROM accounts) AS adoption_rate,
    (rank() OVER (ORDER BY adopting_accounts DESC))::INTEGER AS adoption_rank
FROM feature_usage
LEFT JOIN subscriptions s USING (subscription_id)
LEFT JOIN accounts a ON a.account_id = s.account_id
WHERE feature_name IS NOT NULL
GROUP BY 1
