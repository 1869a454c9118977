-- uses: sales_lines_raw_and_clean
SELECT sls_order_dt, order_date AS cleaned FROM sales_lines_raw_and_clean
