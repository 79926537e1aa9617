SELECT * EXCLUDE (start_date, end_date, number_of_seats, mrr_amount, arr_amount)
FROM $int_subscription_feature_usage
