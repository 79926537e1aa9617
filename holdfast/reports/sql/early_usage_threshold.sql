WITH early AS (
    SELECT
        churn_flag,
        unnest(['usage_count', 'usage_duration_secs']) AS measure,
        unnest([sum(usage_count), sum(usage_duration_secs)]) AS amount
    FROM accounts a
    LEFT JOIN $account_usage u ON u.account_id = a.account_id
        AND usage_date BETWEEN signup_date AND signup_date + 29
    WHERE signup_date IS NOT NULL
    GROUP BY a.account_id, churn_flag
),
buckets AS (
    SELECT
        measure,
        coalesce(list_max([1::BIGINT << n FOR n IN range(62) IF (1::BIGINT << n) <= amount]), 0)
            AS bucket_floor,
        count(*) AS account_count,
        count(*) FILTER (churn_flag) AS churned_accounts
    FROM early
    GROUP BY 1, 2
)
SELECT
    *,
    churned_accounts / account_count AS churn_rate,
    (
        SELECT sum(churned_accounts) / sum(account_count)
        FROM buckets
        WHERE measure = b.measure AND bucket_floor >= b.bucket_floor
    ) AS churn_rate_at_or_above,
    (
        SELECT sum(churned_accounts) / sum(account_count)
        FROM buckets
        WHERE measure = b.measure AND bucket_floor < b.bucket_floor
    ) AS churn_rate_below
FROM buckets b
