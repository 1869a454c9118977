-- uses: sales_lines_raw_and_clean
WITH repriced AS (
    SELECT *,
        CASE
            WHEN sls_price <> 0 THEN abs(sls_price::BIGINT)
            WHEN sls_sales > 0 THEN sls_sales::BIGINT // nullif(sls_quantity, 0)
        END AS derived
    FROM sales_lines_raw_and_clean
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, order_date AS sls_order_dt, ship_date AS sls_ship_dt,
    due_date AS sls_due_dt, coalesce(sls_quantity * abs(derived), if(sls_sales > 0, sls_sales, NULL)) AS sls_sales,
    sls_quantity, derived AS sls_price
FROM repriced
