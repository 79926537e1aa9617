SELECT
    month, plan_tier, industry,
    count(*) AS base_accounts,
    sum(m.starting_mrr)::BIGINT AS starting_mrr,
    coalesce(sum(mrr_change) FILTER (movement = 'expansion'), 0)::BIGINT AS expansion_mrr,
    coalesce(sum(-mrr_change) FILTER (movement = 'contraction'), 0)::BIGINT AS contraction_mrr,
    coalesce(sum(-mrr_change) FILTER (movement = 'churn'), 0)::BIGINT AS churned_mrr,
    sum(mrr) / sum(m.starting_mrr) AS nrr
FROM $mrr_movements_fct m
JOIN accounts USING (account_id)
WHERE m.starting_mrr > 0
GROUP BY ALL
