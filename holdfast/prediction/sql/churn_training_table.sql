WITH daily AS (
    SELECT
        account_id, activity_date,
        sum(usage_count) AS uses, sum(usage_duration_secs) AS secs, sum(error_count) AS errors,
        count(ticket_id) AS tickets, count(*) FILTER (escalation_flag) AS escalations,
        sum(satisfaction_score) AS points, count(satisfaction_score) AS scores
    FROM $account_events
    WHERE churn_event_id IS NULL
    GROUP BY ALL
)
SELECT
    d.account_id, d.activity_date, industry, country, plan_tier, seats,
    coalesce(sum(p.uses) FILTER (p.activity_date > d.activity_date - 14), 0) / 14 AS avg_usage_14d,
    coalesce(sum(p.uses), 0)::BIGINT AS usage_count_30d,
    coalesce(sum(p.secs), 0)::BIGINT AS usage_duration_secs_30d,
    coalesce(sum(p.errors), 0)::BIGINT AS error_count_30d,
    sum(p.tickets)::BIGINT AS tickets_30d,
    sum(p.escalations)::BIGINT AS escalations_30d,
    sum(p.points) / sum(p.scores) AS csat_30d,
    sum(if(p.activity_date > d.activity_date - 15, p.tickets, -p.tickets))::BIGINT AS ticket_trend_30d,
    CASE WHEN d.activity_date <= DATE '2024-12-01' THEN EXISTS (
        FROM $cancellations c WHERE c.account_id = d.account_id
            AND churn_date - d.activity_date BETWEEN 1 AND 30
    )::INTEGER END AS label
FROM daily d
JOIN accounts a ON a.account_id = d.account_id
JOIN daily p ON p.account_id = d.account_id
    AND p.activity_date BETWEEN d.activity_date - 29 AND d.activity_date
GROUP BY 1, 2, 3, 4, 5, 6
