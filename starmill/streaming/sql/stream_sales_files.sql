-- uses: sales_file_lines as crm_sales_details, silver_sales
SELECT * FROM silver_sales
