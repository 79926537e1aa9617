SELECT * FROM churn_events WHERE NOT is_reactivation
