SELECT account_id, min(churn_date) AS first_churn_date FROM $cancellations WHERE churn_date IS NOT NULL
GROUP BY 1
