-- uses: silver_customers
SELECT rank() OVER (ORDER BY cst_id) AS customer_key, cst_id FROM silver_customers
