SELECT * FROM $staging_data_tests
UNION ALL
SELECT * FROM $intermediate_data_tests
UNION ALL
SELECT * FROM $warehouse_data_tests
