WITH filled(view_name, counts) AS (
    SELECT 'stg_accounts', to_json(c)
    FROM (SELECT count(*) AS all_rows, count(COLUMNS(*)) FROM $stg_accounts) c
    UNION ALL
    SELECT 'stg_subscriptions', to_json(c)
    FROM (
        SELECT count(*) AS all_rows, count(COLUMNS(*))
        FROM (SELECT * RENAME (seats AS number_of_seats) FROM subscriptions)
    ) c
    UNION ALL
    SELECT 'stg_feature_usage', to_json(c)
    FROM (SELECT count(*) AS all_rows, count(COLUMNS(*)) FROM $stg_feature_usage) c
    UNION ALL
    SELECT 'stg_support_tickets', to_json(c)
    FROM (SELECT count(*) AS all_rows, count(COLUMNS(*)) FROM support_tickets) c
    UNION ALL
    SELECT 'stg_churn_events', to_json(c)
    FROM (SELECT count(*) AS all_rows, count(COLUMNS(*)) FROM churn_events) c
)
SELECT
    view_name, column_name,
    (list_position(json_keys(counts), column_name) - 1)::INTEGER AS position,
    (counts ->> 'all_rows')::BIGINT AS row_count,
    row_count - (counts ->> column_name)::BIGINT AS null_count
FROM (SELECT *, unnest(json_keys(counts)[2:]) AS column_name FROM filled)
