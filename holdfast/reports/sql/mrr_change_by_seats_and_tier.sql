WITH paying AS (
    SELECT DISTINCT * FROM subscription_extracts
    WHERE account_id IS NOT NULL AND end_date IS NULL AND NOT churn_flag AND mrr_amount > 0
),
periods AS (
    SELECT extract_date AS period_start, lead(extract_date) OVER (ORDER BY extract_date) AS period_end
    FROM (SELECT DISTINCT extract_date FROM subscription_extracts)
),
revenue AS (SELECT account_id, extract_date, sum(mrr_amount) AS mrr FROM paying GROUP BY ALL),
changed AS (
    SELECT a.account_id, period_start, period_end, (b.mrr - a.mrr)::BIGINT AS mrr_change
    FROM periods
    JOIN revenue a ON a.extract_date = period_start
    JOIN revenue b ON b.extract_date = period_end AND b.account_id = a.account_id AND b.mrr != a.mrr
),
kept AS (
    SELECT
        a.account_id, period_start,
        if(a.seats > 0 AND b.seats > 0, (b.seats - a.seats)::HUGEINT * a.mrr_amount // a.seats, 0) AS by_seats,
        b.mrr_amount - a.mrr_amount - by_seats AS rest,
        (a.plan_tier != b.plan_tier) IS TRUE AS has_new_tier
    FROM periods
    JOIN paying a ON a.extract_date = period_start
    JOIN paying b
        ON b.extract_date = period_end AND b.account_id = a.account_id AND b.subscription_id = a.subscription_id
)
SELECT
    account_id, period_start, period_end, if(mrr_change > 0, 'expansion', 'contraction') AS movement,
    mrr_change,
    coalesce(sum(by_seats), 0)::BIGINT AS seat_mrr,
    coalesce(sum(rest) FILTER (has_new_tier), 0)::BIGINT AS tier_mrr,
    coalesce(sum(rest) FILTER (NOT has_new_tier), 0)::BIGINT AS other_mrr,
    mrr_change - seat_mrr - tier_mrr - other_mrr AS subscription_mrr
FROM changed
LEFT JOIN kept USING (account_id, period_start)
GROUP BY account_id, period_start, period_end, mrr_change
