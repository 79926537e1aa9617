SELECT
    f[1] AS usage_id, f[2] AS subscription_id, f[3]::DATE AS usage_date, f[4] AS feature_name,
    f[5]::BIGINT AS usage_count, f[6]::BIGINT AS usage_duration_secs, f[7]::BIGINT AS error_count,
    f[8]::BOOLEAN AS is_beta_feature, line_id
FROM $checked_lines
WHERE source_table = 'feature_usage' AND is_good AND f[1] IS NOT NULL AND f[2] IS NOT NULL
