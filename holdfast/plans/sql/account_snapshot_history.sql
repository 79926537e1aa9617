WITH seen AS (
    SELECT DISTINCT account_id, extract_date,
        struct_pack(*COLUMNS(* EXCLUDE (account_id, extract_date))) AS state
    FROM account_extracts
),
openings AS (
    SELECT * FROM seen
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY extract_date)
)
SELECT
    account_id,
    extract_date AS valid_from,
    lead(extract_date) OVER (PARTITION BY account_id ORDER BY extract_date) AS valid_to,
    valid_to IS NULL AS is_current,
    state.*
FROM openings
