SELECT *, error_count / nullif(usage_count, 0) AS error_ratio
FROM (
    SELECT
        feature_name, is_beta_feature,
        count(*) AS events,
        coalesce(sum(usage_count), 0)::BIGINT AS usage_count,
        coalesce(sum(error_count), 0)::BIGINT AS error_count
    FROM feature_usage
    GROUP BY 1, 2
)
