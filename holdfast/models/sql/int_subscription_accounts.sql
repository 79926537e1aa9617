SELECT
    md5(a.account_id || '-' || coalesce(s.subscription_id, '_dbt_utils_surrogate_key_null_'))
        AS account_subscription_pk,
    a.account_id, s.subscription_id, a.account_name, a.industry, a.country,
    a.signup_date AS account_signup_date, a.referral_source,
    s.plan_tier, s.seats AS number_of_seats, s.is_trial, s.churn_flag,
    s.start_date AS subscription_start_date, s.end_date AS subscription_end_date,
    mrr_amount, arr_amount, upgrade_flag, downgrade_flag, billing_frequency, auto_renew_flag
FROM accounts a
LEFT JOIN subscriptions s USING (account_id)
