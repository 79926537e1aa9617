-- Each account once for every month from its signup through December 2024.
SELECT *, date_diff('month', cohort_month, month)::INTEGER AS months_since_signup
FROM (
    SELECT
        account_id, referral_source,
        date_trunc('month', signup_date)::DATE AS cohort_month,
        unnest(generate_series(cohort_month, DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM accounts
)
