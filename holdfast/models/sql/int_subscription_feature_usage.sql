SELECT
    md5(subscription_id || '-' || md5(feature_name)) AS subscription_feature_usage_pk,
    subscription_id, account_id, md5(feature_name) AS feature_fk, feature_name,
    s.* EXCLUDE (subscription_id, account_id),
    sum(usage_count)::BIGINT AS total_usage_count,
    sum(usage_duration_secs)::BIGINT AS total_usage_duration_secs,
    sum(error_count)::BIGINT AS total_error_count
FROM feature_usage
JOIN $stg_subscriptions s USING (subscription_id)
WHERE feature_name IS NOT NULL
GROUP BY ALL
