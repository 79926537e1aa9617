WITH candidates(candidate_key, severity, sizes) AS (
    VALUES
        ('usage_id', 'warn', ARRAY(SELECT count(*) FROM feature_usage GROUP BY usage_id)),
        (
            'usage_id,subscription_id', 'error',
            ARRAY(SELECT count(*) FROM feature_usage GROUP BY usage_id, subscription_id)
        ),
        (
            'usage_id,subscription_id,usage_date', 'error',
            ARRAY(SELECT count(*) FROM feature_usage GROUP BY usage_id, subscription_id, usage_date)
        )
)
SELECT
    candidate_key, severity,
    len(sizes) AS distinct_keys,
    len([n FOR n IN sizes IF n > 1]) AS repeated_keys,
    coalesce(list_sum([n FOR n IN sizes IF n > 1]), 0)::BIGINT AS affected_rows,
    CASE WHEN repeated_keys = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM candidates
