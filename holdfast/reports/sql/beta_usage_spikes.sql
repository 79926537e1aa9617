WITH daily AS (
    SELECT feature_name, usage_date, count(*) AS events, count(*) FILTER (is_beta_feature) AS beta_events
    FROM feature_usage
    WHERE feature_name IS NOT NULL AND usage_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.feature_name, d.usage_date, d.beta_events,
    coalesce(sum(p.events), 0)::BIGINT AS prior_events,
    d.beta_events / (nullif(prior_events, 0) / 14) AS spike_ratio
FROM daily d
LEFT JOIN daily p ON p.feature_name = d.feature_name
    AND p.usage_date BETWEEN d.usage_date - 14 AND d.usage_date - 1
GROUP BY 1, 2, 3
HAVING d.beta_events >= 3 AND 14 * d.beta_events > 3 * prior_events
