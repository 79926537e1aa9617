SELECT
    account_id, activity_date, total_usage_count, total_error_count, total_features_used, total_tickets,
    total_churn_events, churned_today
FROM $account_activity_fct
WHERE account_id IS NOT NULL AND activity_date IS NOT NULL
