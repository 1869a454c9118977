-- uses: silver_sales, silver_products
WITH launches AS (
    SELECT upper(rtrim(prd_key, ' ')) AS number, min(prd_start_dt) AS launch_date
    FROM silver_products
    GROUP BY number
    HAVING count(prd_start_dt) = count(*)
)
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_sales, launch_date
FROM silver_sales JOIN launches ON number = upper(rtrim(sls_prd_key, ' '))
WHERE sls_order_dt < launch_date
