WITH totals(table_name, row_count, control) AS (
    SELECT 'account_dim', count(*), sum(number_of_seats) FROM $account_dim
    UNION ALL SELECT 'subscription_dim', count(*), sum(mrr_amount) FROM $subscription_dim
    UNION ALL SELECT 'revenue_fct', count(*), sum(lifetime_value) FROM $revenue_fct
    UNION ALL SELECT 'churn_events_fct', count(*), sum(total_churn_events) FROM $churn_events_fct
    UNION ALL SELECT 'support_tickets_fct', count(*), sum(total_support_tickets) FROM $support_tickets_fct
    UNION ALL SELECT 'feature_usage_fct', count(*), sum(total_usage_count) FROM $feature_usage_fct
    UNION ALL SELECT 'account_activity_fct', count(*), sum(total_usage_count) FROM $account_activity_fct
)
SELECT table_name, row_count, coalesce(control, 0)::BIGINT AS control_total FROM totals
