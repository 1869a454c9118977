-- uses: merge_customers, merge_product_versions, merge_sales_orders
-- uses: silver_demographics, silver_locations, silver_categories
WITH customers AS (
    SELECT cst_id, cntry
    FROM merge_customers
    LEFT JOIN silver_demographics person ON upper(rtrim(person.cid, ' ')) = upper(rtrim(cst_key, ' '))
    LEFT JOIN silver_locations place ON upper(rtrim(place.cid, ' ')) = upper(rtrim(cst_key, ' '))
),
products AS (
    SELECT upper(rtrim(prd_key, ' ')) AS number, cat
    FROM merge_product_versions LEFT JOIN silver_categories ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
    WHERE prd_end_dt IS NULL
)
SELECT cntry AS country, cat AS category, count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM merge_sales_orders
LEFT JOIN customers ON cst_id = sls_cust_id
LEFT JOIN products ON number = upper(rtrim(sls_prd_key, ' '))
GROUP BY ALL
