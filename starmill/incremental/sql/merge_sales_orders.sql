-- uses: all_sales_lines as crm_sales_details, silver_sales
SELECT * FROM silver_sales QUALIFY delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY sls_ord_num)
