SELECT account_id, month, sum(mrr_amount)::BIGINT AS mrr
FROM $subscription_months
WHERE mrr_amount > 0
GROUP BY ALL
