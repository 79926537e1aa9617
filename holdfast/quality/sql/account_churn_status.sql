WITH signals AS (
    SELECT
        account_id, churn_flag,
        (SELECT count(*) FROM $cancellations c WHERE c.account_id = a.account_id) AS cancellations,
        (SELECT count(*) FROM subscriptions s WHERE s.account_id = a.account_id) AS subscriptions,
        (
            SELECT count(*) FROM subscriptions s
            WHERE s.account_id = a.account_id AND end_date IS NULL AND NOT s.churn_flag
        ) AS active_subscriptions,
        (
            SELECT is_reactivation FROM churn_events e
            WHERE e.account_id = a.account_id AND is_reactivation IS NOT NULL
            ORDER BY churn_date DESC NULLS LAST, churn_event_id DESC LIMIT 1
        ) IS FALSE AS has_left
    FROM accounts a
)
SELECT
    * EXCLUDE (has_left),
    CASE
        WHEN subscriptions = 0 THEN 'never_subscribed'
        WHEN has_left THEN 'cancelled'
        WHEN active_subscriptions = 0 THEN 'lapsed'
        ELSE 'customer'
    END AS status,
    NOT has_left AND active_subscriptions > 0 AS currently_active_corrected,
    churn_flag IS TRUE AND cancellations = 0 AS flag_without_cancellation,
    churn_flag IS FALSE AND cancellations > 0 AS cancellation_without_flag,
    has_left AND active_subscriptions > 0 AS billed_after_cancellation,
    NOT has_left AND subscriptions > 0 AND active_subscriptions = 0 AS ended_without_cancellation,
    cancellations > 0 AND subscriptions = 0 AS cancellation_without_subscription
FROM signals
