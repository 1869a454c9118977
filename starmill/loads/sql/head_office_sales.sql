-- uses: sales_flat_table
SELECT 'head_office' AS source, * FROM sales_flat_table
