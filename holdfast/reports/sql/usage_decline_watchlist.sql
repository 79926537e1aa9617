WITH paying AS (
    SELECT account_id, sum(mrr_amount)::BIGINT AS current_mrr FROM $valued_subscriptions WHERE is_active
    GROUP BY 1
),
used AS (
    SELECT
        account_id,
        coalesce(sum(usage_count) FILTER (DATE '2024-12-31' - usage_date BETWEEN 30 AND 59), 0)::BIGINT
            AS prior_usage,
        coalesce(sum(usage_count) FILTER (DATE '2024-12-31' - usage_date BETWEEN 0 AND 29), 0)::BIGINT
            AS recent_usage
    FROM $account_usage
    GROUP BY 1
)
SELECT account_id, current_mrr, prior_usage, recent_usage, recent_usage / prior_usage AS usage_ratio
FROM accounts
JOIN paying USING (account_id)
JOIN used USING (account_id)
WHERE current_mrr > 0 AND prior_usage > 0 AND recent_usage <= prior_usage / 2
