WITH tried AS (
    SELECT DISTINCT feature_name, account_id, converted_on
    FROM feature_usage
    JOIN subscriptions USING (subscription_id)
    JOIN $trial_outcomes USING (account_id)
    WHERE is_trial AND feature_name IS NOT NULL AND usage_date < coalesce(converted_on, DATE 'infinity')
),
compared AS (
    SELECT
        feature_name, converted_on,
        EXISTS (FROM tried t WHERE t.feature_name = f.feature_name AND t.account_id = a.account_id) AS has_tried
    FROM (SELECT DISTINCT feature_name FROM tried) f, (SELECT DISTINCT account_id, converted_on FROM tried) a
)
SELECT
    feature_name,
    count(*) FILTER (has_tried) AS trial_accounts,
    count(converted_on) FILTER (has_tried) AS converted_accounts,
    converted_accounts / trial_accounts AS conversion_rate,
    count(*) FILTER (NOT has_tried) AS other_accounts,
    count(converted_on) FILTER (NOT has_tried) / nullif(other_accounts, 0) AS other_conversion_rate,
    conversion_rate / nullif(other_conversion_rate, 0) AS lift
FROM compared
GROUP BY 1
