WITH taken AS (
    SELECT
        feature_name, account_id, date_trunc('month', usage_date)::DATE AS month,
        min(month) OVER (PARTITION BY feature_name, account_id) AS first_month
    FROM $account_usage
    WHERE is_beta_feature AND feature_name IS NOT NULL AND usage_date IS NOT NULL
)
SELECT
    feature_name, month,
    count(*) AS beta_events,
    count(DISTINCT account_id) AS beta_accounts,
    count(DISTINCT account_id) FILTER (month = first_month) AS new_accounts,
    (SELECT count(DISTINCT account_id) FROM taken WHERE feature_name = t.feature_name AND month <= t.month)
        AS cumulative_accounts
FROM taken t
GROUP BY 1, 2
