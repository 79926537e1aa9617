SELECT
    a.*,
    count(churn_event_id) AS total_churn_events,
    count(refund_amount_usd) AS total_refunds,
    count(*) FILTER (is_reactivation) AS total_reactivations,
    sum(refund_amount_usd) AS total_refund_amount_usd,
    count(*) FILTER (preceding_downgrade_flag) AS total_preceding_downgrade_flags,
    count(*) FILTER (preceding_upgrade_flag) AS total_preceding_upgrade_flags,
    count(*) FILTER (reason_code = 'budget') AS total_budget_reason_code,
    count(*) FILTER (reason_code = 'competitor') AS total_competitor_reason_code,
    count(*) FILTER (reason_code = 'features') AS total_features_reason_code,
    count(*) FILTER (reason_code = 'pricing') AS total_pricing_reason_code,
    count(*) FILTER (reason_code = 'support') AS total_support_reason_code,
    count(*) FILTER (reason_code = 'unknown') AS total_unknown_reason_code,
    count(*) FILTER (feedback_text = 'missing features') AS total_feedback_missing_features,
    count(*) FILTER (feedback_text = 'switched to competitor') AS total_feedback_switched_to_competitor,
    count(*) FILTER (feedback_text = 'too expensive') AS total_feedback_to_expensive,
    count(*) FILTER (feedback_text IS NULL) AS total_feedback_not_given,
    avg(refund_amount_usd) AS average_refund_amount,
    max(churn_date) AS last_churn_event_date,
    first(is_reactivation IS TRUE ORDER BY churn_date DESC NULLS LAST, churn_event_id DESC)::BIGINT
        AS currently_active
FROM $stg_accounts a
LEFT JOIN churn_events USING (account_id)
GROUP BY ALL
