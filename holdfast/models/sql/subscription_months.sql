-- Each subscription of an account, once for every month through December 2024 at whose end it is running.
SELECT *
FROM (
    SELECT *, unnest(generate_series(date_trunc('month', start_date), DATE '2024-12-01',
        INTERVAL 1 MONTH))::DATE AS month
    FROM subscriptions
    WHERE account_id IS NOT NULL
)
WHERE end_date IS NULL OR end_date > last_day(month)
