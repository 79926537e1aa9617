SELECT
    *,
    cancellations / sum(cancellations) OVER (PARTITION BY plan_tier) AS share_in_tier,
    share_in_tier / (sum(cancellations) OVER (PARTITION BY reason_code) / sum(cancellations) OVER ()) AS lift,
    (rank() OVER (PARTITION BY plan_tier ORDER BY cancellations DESC))::INTEGER AS reason_rank
FROM (
    SELECT plan_tier, reason_code, count(*) AS cancellations
    FROM $cancellations
    JOIN accounts USING (account_id)
    GROUP BY ALL
)
