-- Every delivered line with its unquoted fields.
-- Types: s text, i bigint, n double, b boolean, d date, t timestamp.
WITH layouts(source_table, types, header) AS (
    VALUES
        ('accounts', 'ssssdssibb',
            'account_id,account_name,industry,country,signup_date,referral_source,plan_tier,seats,is_trial,'
            || 'churn_flag'),
        ('subscriptions', 'ssddsiiibbbbsb',
            'subscription_id,account_id,start_date,end_date,plan_tier,seats,mrr_amount,arr_amount,is_trial,'
            || 'upgrade_flag,downgrade_flag,churn_flag,billing_frequency,auto_renew_flag'),
        ('feature_usage', 'ssdsiiib',
            'usage_id,subscription_id,usage_date,feature_name,usage_count,usage_duration_secs,error_count,'
            || 'is_beta_feature'),
        ('support_tickets', 'ssdtnsinb',
            'ticket_id,account_id,submitted_at,closed_at,resolution_time_hours,priority,'
            || 'first_response_time_minutes,satisfaction_score,escalation_flag'),
        ('churn_events', 'ssdsnbbbs',
            'churn_event_id,account_id,churn_date,reason_code,refund_amount_usd,preceding_upgrade_flag,'
            || 'preceding_downgrade_flag,is_reactivation,feedback_text')
),
split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS pieces
    FROM csv_lines
    LEFT JOIN layouts USING (source_table)
),
unquoted AS (
    SELECT *, [nullif(if(p[1] = '"', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS f FROM split
)
SELECT
    line_id, source_table, file_name, f,
    (line = header) IS TRUE AS is_header,
    (
        array_to_string(pieces, ',') = line AND len(f) = len(types) AND list_bool_and([
            f[i] IS NULL OR CASE types[i]
                WHEN 's' THEN true
                WHEN 'i' THEN regexp_full_match(f[i], '-?[0-9]{1,18}')
                WHEN 'n' THEN regexp_full_match(f[i], '-?[0-9]{1,18}(\.[0-9]+)?')
                WHEN 'b' THEN lower(f[i]) IN ('true', 'false')
                WHEN 'd' THEN len(f[i]) = 10 AND (try_cast(f[i] AS DATE)::VARCHAR = f[i]) IS TRUE
                WHEN 't' THEN len(f[i]) = 19 AND (try_cast(f[i] AS TIMESTAMP)::VARCHAR = f[i]) IS TRUE
            END
            FOR i IN generate_series(1, len(f))
        ])
    ) IS TRUE AS is_good
FROM unquoted
