WITH matched AS (
    SELECT
        reason_code,
        CASE
            WHEN subscription_id IS NULL THEN 'no_subscription'
            WHEN auto_renew_flag THEN 'on'
            WHEN NOT auto_renew_flag THEN 'off'
            ELSE 'unknown'
        END AS renewal
    FROM $cancellations c
    LEFT JOIN subscriptions s ON s.account_id = c.account_id AND start_date <= churn_date
    QUALIFY row_number() OVER (PARTITION BY churn_event_id ORDER BY start_date DESC, subscription_id DESC) = 1
)
SELECT reason_code, renewal, count(*) AS cancellations, count(*) / sum(count(*)) OVER () AS share
FROM matched
GROUP BY 1, 2
