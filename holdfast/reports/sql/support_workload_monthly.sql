WITH monthly AS (
    SELECT
        date_trunc('month', submitted_at)::DATE AS month, priority,
        count(*) AS ticket_count,
        count(DISTINCT account_id) AS account_count,
        count(*) FILTER (escalation_flag) AS escalated_tickets,
        coalesce(sum(resolution_time_hours), 0) AS resolution_hours
    FROM $distinct_tickets
    WHERE submitted_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.ticket_count - coalesce(p.ticket_count, 0) AS ticket_change
FROM monthly m
LEFT JOIN monthly p ON p.priority IS NOT DISTINCT FROM m.priority AND p.month + INTERVAL 1 MONTH = m.month
