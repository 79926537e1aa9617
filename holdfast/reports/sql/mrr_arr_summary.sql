SELECT
    count(*) AS active_subscriptions,
    count(DISTINCT account_id) AS active_accounts,
    coalesce(sum(mrr_amount), 0)::BIGINT AS mrr,
    coalesce(sum(arr_amount), 0)::BIGINT AS arr,
    12 * mrr AS arr_from_mrr,
    count(*) FILTER (arr_amount <> 12 * mrr_amount) AS arr_mismatches
FROM $valued_subscriptions
WHERE is_active
