-- uses: bronze_customers as crm_cust_info, bronze_products as crm_prd_info, bronze_sales as crm_sales_details
-- uses: bronze_locations as erp_loc_a101, bronze_demographics as erp_cust_az12, bronze_categories as erp_px_cat_g1v2
-- uses: export_feed_counts, load_silver
SELECT step, 'bronze' AS layer, table_name, 'loaded' AS status, good_lines + bad_lines AS rows_read,
    good_lines AS rows_loaded, bad_lines AS rows_rejected, NULL::VARCHAR AS error
FROM export_feed_counts
UNION ALL
SELECT step + 6, 'silver', table_name, status, rows_read, rows_loaded, NULL, NULL FROM load_silver
