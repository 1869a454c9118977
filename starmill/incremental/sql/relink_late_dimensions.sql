-- uses: silver_sales, silver_customers, silver_products, merge_customers, merged_raw_products
-- Every raw key has a last version, so each product number among the merged rows is current.
WITH linked AS (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales,
        CASE
            WHEN sls_cust_id IN (SELECT cst_id FROM silver_customers) THEN 'known'
            WHEN sls_cust_id IN (SELECT cst_id FROM merge_customers) THEN 'late'
            ELSE 'missing'
        END AS customer_link,
        CASE
            WHEN number IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products WHERE prd_end_dt IS NULL)
                THEN 'known'
            WHEN number IN (SELECT upper(rtrim(prd_key[7:], ' ')) FROM merged_raw_products) THEN 'late'
            ELSE 'missing'
        END AS product_link
    FROM (SELECT *, upper(rtrim(sls_prd_key, ' ')) AS number FROM silver_sales)
)
SELECT * FROM linked WHERE customer_link <> 'known' OR product_link <> 'known'
