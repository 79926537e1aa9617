WITH seen AS (SELECT DISTINCT * FROM account_extracts)
SELECT
    later.extract_date, earlier.plan_tier AS from_tier, later.plan_tier AS to_tier,
    count(*) AS account_count,
    count(*) / sum(count(*)) OVER (PARTITION BY later.extract_date, earlier.plan_tier) AS share,
    coalesce(sum(later.seats - earlier.seats), 0)::BIGINT AS seat_change
FROM seen later
ASOF JOIN seen earlier ON later.account_id = earlier.account_id AND later.extract_date > earlier.extract_date
GROUP BY 1, 2, 3
