WITH movements AS $mrr_movements_fct,
months AS (
    SELECT unnest(generate_series(min(month), DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM movements
),
bridge AS (
    SELECT
        month,
        coalesce(sum(starting_mrr), 0)::BIGINT AS starting_mrr,
        coalesce(sum(mrr_change) FILTER (movement = 'new'), 0)::BIGINT AS new_mrr,
        coalesce(sum(mrr_change) FILTER (movement = 'reactivation'), 0)::BIGINT AS reactivation_mrr,
        coalesce(sum(mrr_change) FILTER (movement = 'expansion'), 0)::BIGINT AS expansion_mrr,
        coalesce(sum(-mrr_change) FILTER (movement = 'contraction'), 0)::BIGINT AS contraction_mrr,
        coalesce(sum(-mrr_change) FILTER (movement = 'churn'), 0)::BIGINT AS churned_mrr,
        coalesce(sum(mrr), 0)::BIGINT AS ending_mrr
    FROM months
    LEFT JOIN movements USING (month)
    GROUP BY month
)
SELECT *, (starting_mrr + expansion_mrr - contraction_mrr - churned_mrr) / nullif(starting_mrr, 0) AS nrr
FROM bridge
