SELECT usage_id, count(*) AS n FROM feature_usage GROUP BY 1 HAVING n > 1 ORDER BY n DESC, usage_id
