WITH totals(mart, measure, in_raw, in_mart) AS (
    SELECT 'revenue_fct', 'mrr_amount', (SELECT sum(mrr_amount) FROM subscriptions), sum(mrr_amount)
    FROM $revenue_fct
    UNION ALL
    SELECT 'feature_usage_fct', 'usage_count', (SELECT sum(usage_count) FROM feature_usage),
        sum(total_usage_count)
    FROM $feature_usage_fct
    UNION ALL
    SELECT
        'account_activity_fct', 'usage_count', (SELECT sum(usage_count) FROM feature_usage),
        sum(total_usage_count)
    FROM $account_activity_fct
    UNION ALL
    SELECT 'account_activity_fct', 'ticket_rows', (SELECT count(*) FROM support_tickets), sum(total_tickets)
    FROM $account_activity_fct
    UNION ALL
    SELECT
        'support_tickets_fct', 'tickets',
        (SELECT count(DISTINCT ticket_id) FROM support_tickets), sum(total_support_tickets)
    FROM $support_tickets_fct
    UNION ALL
    SELECT 'churn_events_fct', 'churn_events', (SELECT count(*) FROM churn_events), sum(total_churn_events)
    FROM $churn_events_fct
)
SELECT
    mart, measure,
    coalesce(in_raw, 0)::BIGINT AS raw_total,
    coalesce(in_mart, 0)::BIGINT AS mart_total,
    raw_total - mart_total AS lost
FROM totals
