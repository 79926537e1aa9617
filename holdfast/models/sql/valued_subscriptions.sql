SELECT
    *,
    end_date IS NULL AND churn_flag IS FALSE AS is_active,
    mrr_amount * date_diff('month', start_date, coalesce(end_date, DATE '2024-12-31')) AS lifetime_value
FROM subscriptions
