WITH paid AS $account_monthly_mrr,
carried AS (SELECT account_id, (month + INTERVAL 1 MONTH)::DATE AS month, mrr FROM paid),
compared AS (
    SELECT account_id, month, coalesce(carried.mrr, 0) AS starting_mrr, coalesce(paid.mrr, 0) AS mrr
    FROM paid FULL JOIN carried USING (account_id, month)
)
SELECT
    *,
    mrr - starting_mrr AS mrr_change,
    CASE
        WHEN month = min(month) OVER (PARTITION BY account_id) THEN 'new'
        WHEN starting_mrr = 0 THEN 'reactivation'
        WHEN mrr = 0 THEN 'churn'
        WHEN mrr > starting_mrr THEN 'expansion'
        WHEN mrr < starting_mrr THEN 'contraction'
        ELSE 'flat'
    END AS movement
FROM compared
WHERE month <= DATE '2024-12-01'
