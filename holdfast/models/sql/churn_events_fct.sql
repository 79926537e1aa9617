SELECT * EXCLUDE (account_name, signup_date, number_of_seats) FROM $int_account_churn_events
