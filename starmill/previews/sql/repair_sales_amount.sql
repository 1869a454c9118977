-- uses: sales_lines_raw_and_clean
SELECT sls_sales, sls_quantity, sls_price, amount AS cleaned FROM sales_lines_raw_and_clean
