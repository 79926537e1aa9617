WITH days AS (SELECT DATE '2024-12-04' + range::INTEGER AS forecast_date FROM range(28))
SELECT
    priority, forecast_date,
    count(*) FILTER (submitted_at = forecast_date) AS actual_tickets,
    count(*) FILTER (
        submitted_at BETWEEN '2024-11-27' AND '2024-12-03' AND weekday(submitted_at) = weekday(forecast_date)
    ) AS baseline_tickets
FROM (SELECT unnest(['low', 'medium', 'high', 'urgent']) AS priority, forecast_date FROM days)
LEFT JOIN $distinct_tickets USING (priority)
GROUP BY 1, 2
