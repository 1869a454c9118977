-- uses: silver_customers, silver_products, silver_categories
WITH texts AS (
    SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_id::VARCHAR AS row_id, cst_key AS found_value
    FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_id::VARCHAR, prd_nm FROM silver_products
    UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', id, cat FROM silver_categories
    UNION ALL SELECT 'erp_px_cat_g1v2', 'sub_cat', id, sub_cat FROM silver_categories
    UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', id, maintenance FROM silver_categories
)
SELECT * FROM texts WHERE regexp_matches(found_value, '^ +[^ ]')
