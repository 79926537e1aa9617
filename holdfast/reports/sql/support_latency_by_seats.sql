SELECT
    CASE WHEN seats < 10 THEN 'small' WHEN seats < 50 THEN 'medium' WHEN seats >= 50 THEN 'large'
        ELSE 'unknown' END AS seat_band,
    plan_tier,
    count(*) AS ticket_count,
    avg(resolution_time_hours) AS avg_resolution_hours,
    quantile_disc(resolution_time_hours, 0.5) AS p50_resolution_hours,
    quantile_disc(resolution_time_hours, 0.9) AS p90_resolution_hours,
    avg(first_response_time_minutes) AS avg_first_response_minutes
FROM $distinct_tickets
JOIN accounts USING (account_id)
GROUP BY ALL
