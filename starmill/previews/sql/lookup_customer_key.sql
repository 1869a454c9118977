-- uses: silver_sales, dim_customers
SELECT sls_ord_num, sls_cust_id, customer_key FROM silver_sales LEFT JOIN dim_customers ON customer_id = sls_cust_id
