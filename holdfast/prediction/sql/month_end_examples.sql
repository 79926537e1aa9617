SELECT
    account_id, cutoff_date,
    EXISTS (
        FROM $cancellations c WHERE c.account_id = e.account_id AND churn_date - cutoff_date BETWEEN 1 AND 30
    )::INTEGER AS label,
    lookback.*
FROM (SELECT DISTINCT account_id, last_day(month) AS cutoff_date FROM $subscription_months) e,
LATERAL (
    SELECT
        coalesce(sum(h.usage_count), 0)::BIGINT AS usage_count,
        coalesce(sum(h.usage_count) FILTER (days_ago < 14), 0)::BIGINT AS recent_usage_count,
        count(ticket_id) AS tickets,
        avg(satisfaction_score) AS avg_satisfaction_score
    FROM (SELECT *, cutoff_date - activity_date AS days_ago FROM $account_events) h
    WHERE h.account_id = e.account_id AND activity_date BETWEEN cutoff_date - 29 AND cutoff_date
) lookback
WHERE account_id IN (SELECT account_id FROM accounts) AND cutoff_date <= DATE '2024-11-30'
