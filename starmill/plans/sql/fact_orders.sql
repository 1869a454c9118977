-- uses: silver_sales
SELECT sls_ord_num AS order_number, if(count(DISTINCT sls_cust_id) = 1, max(sls_cust_id), NULL) AS customer_id,
    min(sls_order_dt) AS order_date, max(sls_ship_dt) AS last_ship_date, count(*) AS line_count,
    count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS product_count,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
    count(DISTINCT sls_cust_id) <= 1 AND count(DISTINCT sls_order_dt) <= 1 AS consistent
FROM silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
