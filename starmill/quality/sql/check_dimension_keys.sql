-- uses: dim_customers, dim_products
WITH held AS (
    SELECT 'customer_key' AS column_name, customer_key::VARCHAR AS key_value FROM dim_customers
    UNION ALL SELECT 'customer_id', customer_id::VARCHAR FROM dim_customers
    UNION ALL SELECT 'product_key', product_key::VARCHAR FROM dim_products
    UNION ALL SELECT 'product_number', upper(rtrim(product_number, ' ')) FROM dim_products
)
SELECT column_name, key_value, count(*) AS duplicate_count
FROM held
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING duplicate_count > 1
