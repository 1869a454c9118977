-- uses: check_dimension_keys
SELECT try_cast(key_value AS BIGINT) AS customer_key, duplicate_count
FROM check_dimension_keys
WHERE column_name = 'customer_key'
