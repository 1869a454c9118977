-- uses: silver_sales, silver_customers
SELECT * FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM silver_customers)
