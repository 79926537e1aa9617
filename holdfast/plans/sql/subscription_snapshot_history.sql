WITH calendar AS (
    SELECT extract_date, row_number() OVER by_date AS place, lead(extract_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT extract_date FROM subscription_extracts)
    WINDOW by_date AS (ORDER BY extract_date)
),
seen AS (
    SELECT DISTINCT
        subscription_id, extract_date,
        struct_pack(*COLUMNS(* EXCLUDE (subscription_id, extract_date))) AS state
    FROM subscription_extracts
),
runs AS (
    SELECT subscription_id, state, min(extract_date) AS valid_from, last(next_date ORDER BY place) AS valid_to
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY subscription_id, state ORDER BY place) AS run
        FROM seen
        JOIN calendar USING (extract_date)
    )
    GROUP BY subscription_id, state, run
)
SELECT subscription_id, valid_from, valid_to, valid_to IS NULL AS is_current, state.* FROM runs
