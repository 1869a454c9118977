-- uses: merge_customers, merge_product_versions, merge_sales_orders
SELECT table_name, record_key, list(content ORDER BY content) AS contents
FROM (
    SELECT 'crm_cust_info' AS table_name, cst_id::VARCHAR AS record_key, to_json(r)::VARCHAR AS content
    FROM (SELECT * EXCLUDE (outcome) FROM merge_customers) r
    UNION ALL
    SELECT 'crm_prd_info', prd_id::VARCHAR, to_json(r)::VARCHAR FROM merge_product_versions r
    UNION ALL
    SELECT 'crm_sales_details', sls_ord_num, to_json(r)::VARCHAR
    FROM (SELECT * EXCLUDE (delivered_at) FROM merge_sales_orders) r
)
GROUP BY ALL
