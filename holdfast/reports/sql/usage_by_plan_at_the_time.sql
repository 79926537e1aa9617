WITH credited AS (
    SELECT u.*, e.extract_date, e.plan_tier
    FROM (SELECT *, row_number() OVER () AS usage_row FROM feature_usage WHERE usage_date IS NOT NULL) u
    LEFT JOIN subscription_extracts e ON e.subscription_id = u.subscription_id AND extract_date <= usage_date
    QUALIFY row_number() OVER (PARTITION BY usage_row ORDER BY extract_date DESC) = 1
)
SELECT
    date_trunc('month', usage_date)::DATE AS month, extract_date IS NOT NULL AS has_history, plan_tier,
    count(*) AS events,
    count(DISTINCT subscription_id) AS subscription_count,
    coalesce(sum(usage_count), 0)::BIGINT AS usage_count
FROM credited
GROUP BY 1, 2, 3
