SELECT
    a.*,
    count(satisfaction_score) AS total_satisfaction_scores,
    count(DISTINCT ticket_id) AS total_support_tickets,
    sum(resolution_time_hours) AS total_resolution_time_hours,
    sum(first_response_time_minutes)::BIGINT AS total_first_response_time_minutes,
    sum(satisfaction_score) AS total_satisfaction_score,
    count(*) FILTER (escalation_flag) AS total_escalated_tickets,
    count(*) FILTER (NOT escalation_flag) AS total_unescalated_tickets,
    count(*) FILTER (priority = 'high') AS total_high_priority,
    count(*) FILTER (priority = 'low') AS total_low_priority,
    count(*) FILTER (priority = 'medium') AS total_medium_priority,
    count(*) FILTER (priority = 'urgent') AS total_urgent_priority,
    sum(resolution_time_hours) / count(DISTINCT ticket_id) AS average_resolution_time_hours,
    sum(first_response_time_minutes) / count(DISTINCT ticket_id) AS average_first_response_time_minutes,
    avg(satisfaction_score) AS average_satisfaction_score
FROM $stg_accounts a
LEFT JOIN support_tickets USING (account_id)
GROUP BY ALL
