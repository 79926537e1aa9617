WITH states AS (
    SELECT DISTINCT
        subscription_id, extract_date, downgrade_flag,
        coalesce(mrr_amount, 0) AS mrr, end_date IS NULL AND churn_flag IS FALSE AS is_active
    FROM subscription_extracts
),
periods AS (
    SELECT extract_date AS period_start, lead(extract_date) OVER (ORDER BY extract_date) AS period_end
    FROM (SELECT DISTINCT extract_date FROM states)
    QUALIFY period_end IS NOT NULL
)
SELECT
    period_start, period_end,
    coalesce(sum(a.mrr), 0)::BIGINT AS starting_mrr,
    coalesce(sum(a.mrr) FILTER (NOT b.is_active), 0)::BIGINT AS churned_mrr,
    coalesce(sum(greatest(a.mrr - b.mrr, 0)) FILTER (b.is_active AND b.downgrade_flag), 0)::BIGINT
        AS downgrade_mrr,
    coalesce(sum(a.mrr) FILTER (b.subscription_id IS NULL), 0)::BIGINT AS missing_mrr,
    (churned_mrr + downgrade_mrr) / nullif(starting_mrr, 0) AS revenue_churn_rate
FROM periods
LEFT JOIN states a ON a.extract_date = period_start AND a.is_active
LEFT JOIN states b ON b.extract_date = period_end AND b.subscription_id = a.subscription_id
GROUP BY 1, 2
