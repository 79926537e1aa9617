SELECT
    usage_date, feature_name,
    if(bool_or(line_id IS NULL), 'update', 'insert') AS action,
    count(line_id) AS added_events,
    count(*) AS events,
    coalesce(sum(usage_count), 0)::BIGINT AS usage_count,
    coalesce(sum(error_count), 0)::BIGINT AS error_count
FROM (FROM feature_usage UNION ALL BY NAME FROM $delivered_usage)
GROUP BY 1, 2
HAVING added_events > 0
