SELECT
    feature_name, date_trunc('month', usage_date)::DATE AS month,
    count(*) AS events, count(DISTINCT account_id) AS accounts
FROM $account_usage
WHERE feature_name IS NOT NULL AND usage_date IS NOT NULL
GROUP BY 1, 2
