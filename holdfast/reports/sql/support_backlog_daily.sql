WITH tickets AS (
    SELECT
        submitted_at,
        CASE WHEN closed_at IS NOT NULL THEN greatest(make_timestamp(epoch_us(closed_at))::DATE,
            submitted_at) END
            AS closed_on
    FROM $distinct_tickets
),
days AS (
    SELECT unnest(generate_series(min(submitted_at), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS report_date
    FROM tickets
)
SELECT
    report_date,
    count(*) FILTER (submitted_at = report_date) AS opened,
    count(*) FILTER (closed_on = report_date) AS closed,
    count(*) FILTER (closed_on IS NULL OR closed_on > report_date) AS backlog
FROM days
JOIN tickets ON submitted_at <= report_date
GROUP BY 1
