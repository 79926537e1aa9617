SELECT
    account_id,
    count(*) AS escalated_tickets,
    list(ticket_id ORDER BY submitted_at, ticket_id)[3] AS alert_ticket_id,
    list(submitted_at ORDER BY submitted_at)[3] AS alert_date,
    max(submitted_at) AS last_escalation_date
FROM $distinct_tickets
WHERE escalation_flag AND account_id IS NOT NULL AND submitted_at IS NOT NULL
GROUP BY 1
HAVING count(*) > 2
