SELECT *, error_count / nullif(usage_count, 0) AS error_ratio
FROM (
    SELECT
        usage_date, feature_name,
        count(*) AS events,
        count(*) FILTER (is_beta_feature) AS beta_events,
        coalesce(sum(usage_count), 0)::BIGINT AS usage_count,
        coalesce(sum(usage_duration_secs), 0)::BIGINT AS usage_duration_secs,
        coalesce(sum(error_count), 0)::BIGINT AS error_count
    FROM feature_usage
    WHERE usage_date IS NOT NULL AND feature_name IS NOT NULL
    GROUP BY 1, 2
)
