SELECT DISTINCT ON (usage_id) *
FROM feature_usage
ORDER BY
    usage_date DESC NULLS LAST, subscription_id DESC NULLS LAST, feature_name DESC NULLS LAST,
    usage_count DESC NULLS LAST, usage_duration_secs DESC NULLS LAST, error_count DESC NULLS LAST,
    is_beta_feature DESC NULLS LAST
