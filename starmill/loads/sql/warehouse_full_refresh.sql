-- uses: bronze_customers as crm_cust_info, bronze_products as crm_prd_info, bronze_sales as crm_sales_details
-- uses: bronze_locations as erp_loc_a101, bronze_demographics as erp_cust_az12, bronze_categories as erp_px_cat_g1v2
-- uses: sales_flat_table
SELECT * FROM sales_flat_table
