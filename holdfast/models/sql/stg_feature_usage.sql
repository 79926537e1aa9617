SELECT md5(usage_id || '-' || coalesce(subscription_id, '_dbt_utils_surrogate_key_null_'))
    AS feature_usage_pk, *
FROM feature_usage
