WITH active AS (SELECT DISTINCT account_id, usage_date FROM $account_usage)
SELECT
    activity_date,
    count(DISTINCT account_id) FILTER (usage_date = activity_date) AS dau,
    count(DISTINCT account_id) FILTER (usage_date > activity_date - 7) AS wau,
    count(DISTINCT account_id) AS mau
FROM (SELECT DISTINCT usage_date AS activity_date FROM active)
JOIN active ON usage_date BETWEEN activity_date - 29 AND activity_date
GROUP BY 1
