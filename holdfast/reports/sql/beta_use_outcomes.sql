SELECT
    CASE WHEN beta_share = 0 THEN 'none' WHEN beta_share < 0.1 THEN 'low' WHEN beta_share < 0.25 THEN 'medium'
        ELSE 'high' END AS beta_band,
    count(*) AS account_count,
    count(csat) AS scored_accounts,
    avg(csat) AS avg_csat,
    sum(upgraded)::BIGINT AS upgraded_accounts,
    avg(upgraded) AS upgrade_rate
FROM $beta_use_by_account
GROUP BY 1
