SELECT
    plan_tier, industry, priority,
    count(*) AS ticket_count,
    count(satisfaction_score) AS scored_tickets,
    avg(resolution_time_hours) AS mttr_hours,
    avg(first_response_time_minutes) AS avg_first_response_minutes,
    avg(satisfaction_score) AS csat
FROM $distinct_tickets
JOIN accounts USING (account_id)
GROUP BY ALL
