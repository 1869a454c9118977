-- uses: merged_raw_products as crm_prd_info, silver_products
SELECT * FROM silver_products
