WITH trials AS (
    SELECT account_id, referral_source, min(start_date) AS trial_start
    FROM subscriptions s
    JOIN accounts USING (account_id)
    WHERE s.is_trial AND start_date IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, min(start_date) AS converted_on
FROM trials t
LEFT JOIN subscriptions s ON s.account_id = t.account_id AND NOT is_trial AND start_date > trial_start
GROUP BY ALL
