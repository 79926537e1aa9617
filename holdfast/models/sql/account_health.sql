SELECT a.account_id, support.*, used.*, billing.*
FROM accounts a,
LATERAL (
    SELECT
        count(*) AS total_tickets,
        count(*) FILTER (escalation_flag) AS escalated_tickets,
        avg(satisfaction_score) AS avg_satisfaction_score
    FROM $distinct_tickets t
    WHERE t.account_id = a.account_id
) support,
LATERAL (
    SELECT
        coalesce(sum(usage_count), 0)::BIGINT AS total_usage_count,
        coalesce(sum(error_count), 0)::BIGINT AS total_error_count,
        max(usage_date) AS last_usage_date
    FROM $account_usage u
    WHERE u.account_id = a.account_id
) used,
LATERAL (
    SELECT
        coalesce(sum(lifetime_value), 0)::BIGINT AS lifetime_spend,
        coalesce(sum(mrr_amount) FILTER (is_active), 0)::BIGINT AS current_mrr,
        CASE bool_or(is_active) WHEN true THEN 'active' WHEN false THEN 'inactive' ELSE 'never_subscribed' END
            AS status
    FROM $valued_subscriptions s
    WHERE s.account_id = a.account_id
) billing
