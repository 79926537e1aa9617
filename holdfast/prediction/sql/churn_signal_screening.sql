WITH amounts(account_id, day, signal, amount) AS (
    SELECT
        account_id, usage_date, unnest(['usage_count', 'usage_duration_secs', 'error_count', 'beta_events']),
        unnest([usage_count, usage_duration_secs, error_count, is_beta_feature::BIGINT])
    FROM $account_usage
    UNION ALL
    SELECT
        account_id, submitted_at, unnest(['tickets', 'urgent_tickets', 'high_tickets', 'escalations']),
        unnest([true, priority = 'urgent', priority = 'high', escalation_flag])::BIGINT
    FROM support_tickets
),
signals AS (
    SELECT unnest([
        'usage_count', 'usage_duration_secs', 'error_count', 'beta_events', 'tickets', 'urgent_tickets',
        'high_tickets', 'escalations'
    ]) AS signal
),
valued AS MATERIALIZED (
    SELECT e.signal, label, coalesce(sum(amount), 0) AS value
    FROM (SELECT account_id, cutoff_date, label, signal FROM $month_end_examples, signals) e
    LEFT JOIN amounts a
        ON a.account_id = e.account_id AND a.signal = e.signal AND day BETWEEN cutoff_date - 29 AND cutoff_date
    GROUP BY e.account_id, cutoff_date, e.signal, label
),
areas AS (
    SELECT signal, avg((sign(a.value - b.value) + 1) / 2) AS auc
    FROM valued a JOIN valued b USING (signal)
    WHERE a.label = 1 AND b.label = 0
    GROUP BY 1
)
SELECT
    signal, count(label) AS examples, count(*) FILTER (label = 1) AS churned_examples,
    avg((value = 0)::INTEGER) AS zero_share, avg(value) FILTER (label = 1) AS mean_churned,
    avg(value) FILTER (label = 0) AS mean_retained, any_value(auc) AS auc
FROM signals LEFT JOIN valued USING (signal) LEFT JOIN areas USING (signal)
GROUP BY 1
