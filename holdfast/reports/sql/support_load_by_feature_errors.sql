WITH use_days AS (
    SELECT
        feature_name,
        bool_or(error_count > 0) IS TRUE AS has_errors,
        EXISTS (
            FROM support_tickets t
            WHERE t.account_id = u.account_id AND submitted_at BETWEEN usage_date AND usage_date + 7
        ) AS is_followed
    FROM $account_usage u
    WHERE account_id IN (SELECT account_id FROM accounts) AND feature_name IS NOT NULL AND usage_date IS NOT NULL
    GROUP BY account_id, feature_name, usage_date
)
SELECT
    feature_name,
    count(*) FILTER (has_errors) AS error_days,
    count(*) FILTER (has_errors AND is_followed) AS error_days_followed,
    count(*) FILTER (NOT has_errors) AS clean_days,
    count(*) FILTER (NOT has_errors AND is_followed) AS clean_days_followed,
    error_days_followed / nullif(error_days, 0) AS error_ticket_rate,
    clean_days_followed / nullif(clean_days, 0) AS clean_ticket_rate,
    error_ticket_rate / nullif(clean_ticket_rate, 0) AS lift
FROM use_days
GROUP BY 1
