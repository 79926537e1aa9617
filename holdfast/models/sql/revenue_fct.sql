SELECT
    * EXCLUDE (
        account_subscription_pk,
        mrr_amount, arr_amount, upgrade_flag, downgrade_flag, billing_frequency, auto_renew_flag
    ),
    date_diff('month', subscription_start_date, coalesce(subscription_end_date, DATE '2024-12-31'))
        AS total_months_subscribed,
    mrr_amount, arr_amount, upgrade_flag, downgrade_flag, billing_frequency, auto_renew_flag,
    mrr_amount * total_months_subscribed AS lifetime_value,
    subscription_end_date - subscription_start_date AS time_to_churn_days
FROM $int_subscription_accounts
