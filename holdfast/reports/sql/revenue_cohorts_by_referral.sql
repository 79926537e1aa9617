SELECT
    *,
    sum(mrr) OVER (PARTITION BY cohort_month, referral_source ORDER BY months_since_signup) / cohort_accounts
        AS cumulative_mrr_per_account
FROM (
    SELECT
        cohort_month, referral_source, months_since_signup,
        count(*) AS cohort_accounts, count(m.mrr) AS paying_accounts, coalesce(sum(m.mrr), 0)::BIGINT AS mrr
    FROM $cohort_months
    LEFT JOIN $account_monthly_mrr m USING (account_id, month)
    GROUP BY ALL
)
