WITH base AS (
    SELECT account_id, (month + INTERVAL 1 MONTH)::DATE AS month
    FROM $account_monthly_mrr m
    WHERE m.month < DATE '2024-12-01'
)
SELECT
    month,
    count(DISTINCT b.account_id) AS base_accounts,
    count(DISTINCT c.account_id) AS churned_accounts,
    churned_accounts / base_accounts AS logo_churn_rate
FROM base b
LEFT JOIN $cancellations c ON c.account_id = b.account_id AND date_trunc('month', churn_date) = month
GROUP BY 1
