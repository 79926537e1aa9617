SELECT
    churn_flag::INTEGER AS label,
    (
        SELECT ln(1 + count(*))
        FROM $account_usage u
        WHERE u.account_id = a.account_id AND usage_date BETWEEN signup_date AND signup_date + 29
    ) AS early_usage,
    support.*,
    terms.*
FROM accounts a,
LATERAL (
    SELECT
        coalesce(avg((satisfaction_score < 3)::INTEGER), 0) AS low_score_share,
        coalesce(avg((escalation_flag IS TRUE)::INTEGER), 0) AS escalation_share
    FROM $distinct_tickets t
    WHERE t.account_id = a.account_id
) support,
LATERAL (
    SELECT
        coalesce(avg((billing_frequency IS NOT DISTINCT FROM 'annual')::INTEGER), 0) AS annual_share,
        (bool_or(s.is_trial) IS TRUE)::INTEGER AS had_trial
    FROM subscriptions s
    WHERE s.account_id = a.account_id
) terms
WHERE churn_flag IS NOT NULL
