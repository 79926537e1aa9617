SELECT
    cohort_month, months_since_signup,
    count(*) AS cohort_accounts,
    count(used.account_id) AS active_accounts,
    active_accounts / cohort_accounts AS retention_rate
FROM $cohort_months c
LEFT JOIN (SELECT DISTINCT account_id, date_trunc('month', usage_date) AS month FROM $account_usage) used
    ON used.account_id = c.account_id AND used.month = c.month
GROUP BY 1, 2
