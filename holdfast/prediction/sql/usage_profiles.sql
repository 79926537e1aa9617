WITH features AS (
    SELECT list_sort(list(DISTINCT feature_name)) AS names FROM feature_usage WHERE feature_name IS NOT NULL
),
counted AS (
    SELECT account_id, count(*) AS events, histogram(feature_name) AS counts, (FROM features) AS names
    FROM $account_usage
    JOIN accounts USING (account_id)
    WHERE feature_name IS NOT NULL
    GROUP BY 1
)
SELECT account_id, events, [coalesce(counts[name], 0) / events FOR name IN names] AS profile FROM counted
