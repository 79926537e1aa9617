SELECT
    avg((is_beta_feature IS TRUE)::INTEGER) AS beta_share,
    (SELECT avg(satisfaction_score) FROM $distinct_tickets t WHERE t.account_id = a.account_id) AS csat,
    EXISTS (FROM subscriptions s WHERE s.account_id = a.account_id AND upgrade_flag)::INTEGER AS upgraded
FROM accounts a
JOIN $account_usage USING (account_id)
GROUP BY a.account_id
