SELECT
    date_trunc('month', signup_date)::DATE AS cohort_month,
    count(*) AS cohort_accounts,
    count(first_churn_date) AS churned_accounts,
    avg(first_churn_date - signup_date) AS avg_days_to_churn,
    median(first_churn_date - signup_date) AS median_days_to_churn
FROM accounts
LEFT JOIN $first_cancellations USING (account_id)
WHERE signup_date IS NOT NULL
GROUP BY 1
