WITH running AS (
    SELECT
        account_id, ticket_id, submitted_at,
        avg(satisfaction_score) OVER so_far < 3 AS is_low,
        count(*) FILTER (escalation_flag) OVER so_far > 2 AS is_escalating
    FROM $distinct_tickets
    WHERE account_id IS NOT NULL AND submitted_at IS NOT NULL
    WINDOW so_far AS (PARTITION BY account_id ORDER BY submitted_at, ticket_id)
),
tipped AS (
    SELECT *
    FROM running
    WHERE is_low OR is_escalating
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY submitted_at, ticket_id) = 1
)
SELECT
    t.account_id, ticket_id AS trigger_ticket_id, submitted_at AS trigger_date,
    CASE WHEN is_low AND is_escalating THEN 'both' WHEN is_low THEN 'low_csat' ELSE 'escalations' END
        AS cause,
    min(c.churn_date) AS churn_date,
    count(c.churn_date) > 0 AS churned_within_60_days
FROM tipped t
LEFT JOIN $cancellations c ON c.account_id = t.account_id
    AND c.churn_date BETWEEN submitted_at + 1 AND submitted_at + 60
GROUP BY ALL
