SELECT * EXCLUDE (account_id) FROM $stg_subscriptions
