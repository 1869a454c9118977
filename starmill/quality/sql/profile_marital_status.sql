-- uses: silver_customers
SELECT DISTINCT cst_marital_status FROM silver_customers
