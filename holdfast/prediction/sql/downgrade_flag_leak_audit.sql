SELECT
    churn_event_id, c.account_id,
    CASE
        WHEN bool_or(churn_date - start_date BETWEEN 1 AND 90) THEN 'historical'
        WHEN bool_or(churn_date = start_date) THEN 'simultaneous'
        ELSE 'unsupported'
    END AS verdict,
    (min(churn_date - start_date) FILTER (churn_date - start_date BETWEEN 1 AND 90))::INTEGER AS days_before
FROM $cancellations c
LEFT JOIN subscriptions s ON s.account_id = c.account_id AND downgrade_flag
WHERE preceding_downgrade_flag
GROUP BY 1, 2
