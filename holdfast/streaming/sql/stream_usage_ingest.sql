SELECT DISTINCT * FROM $stg_feature_usage
