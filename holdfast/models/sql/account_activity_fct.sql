WITH happened AS $account_events,
days AS (SELECT DISTINCT account_id, activity_date FROM happened)
SELECT
    md5(
        coalesce(d.account_id, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(d.activity_date::VARCHAR, '_dbt_utils_surrogate_key_null_')
    ) AS account_date_pk,
    d.*,
    a.* EXCLUDE (account_id, churn_flag),
    coalesce(sum(resolution_time_hours), 0) AS total_resolution_time_hours,
    coalesce(avg(resolution_time_hours), 0) AS avg_resolution_time_hours,
    coalesce(sum(first_response_time_minutes), 0)::BIGINT AS total_first_response_time_minutes,
    coalesce(avg(first_response_time_minutes), 0) AS avg_first_response_time_minutes,
    count(ticket_id) AS total_tickets,
    count(*) FILTER (priority = 'high') AS total_high_priority_tickets,
    count(*) FILTER (priority = 'low') AS total_low_priority_tickets,
    count(*) FILTER (priority = 'medium') AS total_medium_priority_tickets,
    count(*) FILTER (priority = 'urgent') AS total_urgent_priority_tickets,
    count(*) FILTER (escalation_flag) AS total_escalated_ticket,
    coalesce(sum(satisfaction_score), 0) AS total_response_satisfaction_score,
    coalesce(avg(satisfaction_score), 0) AS average_response_satisfaction_score,
    count(DISTINCT feature_name) AS total_features_used,
    count(*) FILTER (is_beta_feature) AS total_beta_features_used,
    coalesce(sum(usage_count), 0)::BIGINT AS total_usage_count,
    coalesce(sum(usage_duration_secs), 0)::BIGINT AS total_usage_duration_secs,
    coalesce(sum(error_count), 0)::BIGINT AS total_error_count,
    count(churn_event_id) AS total_churn_events,
    string_agg(DISTINCT reason_code, ', ' ORDER BY reason_code) AS churn_reason_code,
    coalesce(sum(e.refund_amount_usd), 0) AS refund_amount_usd,
    bool_or(e.preceding_upgrade_flag) AS preceding_upgrade_flag,
    bool_or(e.preceding_downgrade_flag) AS preceding_downgrade_flag,
    string_agg(DISTINCT feedback_text, ', ' ORDER BY feedback_text) AS churn_feedback_text,
    count(churn_event_id) > 0 AS churned_today
FROM days d
LEFT JOIN happened e ON e.account_id = d.account_id AND e.activity_date = d.activity_date
LEFT JOIN $account_dim a ON a.account_id = d.account_id
GROUP BY ALL
