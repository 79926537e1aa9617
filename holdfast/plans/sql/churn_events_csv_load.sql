SELECT
    line_id, f[1] AS churn_event_id, f[2] AS account_id, f[3]::DATE AS churn_date, f[4] AS reason_code,
    f[5]::DOUBLE AS refund_amount_usd, f[6]::BOOLEAN AS preceding_upgrade_flag,
    f[7]::BOOLEAN AS preceding_downgrade_flag, f[8]::BOOLEAN AS is_reactivation, f[9] AS feedback_text
FROM $checked_lines
WHERE source_table = 'churn_events' AND is_good
