SELECT
    unnest(['csat', 'upgraded']) AS outcome,
    unnest([count(csat), count(*)]) AS account_count,
    nullif(unnest([corr(beta_share, csat), corr(beta_share, upgraded)]), 'NaN') AS correlation
FROM $beta_use_by_account
