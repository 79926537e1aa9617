SELECT
    subscription_id, usage_date, account_id,
    count(*) AS events,
    count(*) FILTER (is_beta_feature) AS beta_events,
    count(DISTINCT feature_name) AS features_used,
    coalesce(sum(u.usage_count), 0)::BIGINT AS usage_count,
    coalesce(sum(u.usage_duration_secs), 0)::BIGINT AS usage_duration_secs,
    coalesce(sum(u.error_count), 0)::BIGINT AS error_count,
    coalesce(sum(u.error_count), 0) / nullif(sum(u.usage_count), 0) AS error_ratio
FROM (SELECT DISTINCT * FROM feature_usage) u
JOIN subscriptions USING (subscription_id)
WHERE usage_date IS NOT NULL
GROUP BY ALL
