WITH winners AS (SELECT DISTINCT ON (usage_id, subscription_id) * FROM $delivered_usage ORDER BY line_id DESC)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM feature_usage ANTI JOIN winners USING (usage_id, subscription_id)
