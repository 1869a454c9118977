-- uses: sales_lines_raw_and_clean
SELECT * EXCLUDE (order_date, ship_date, due_date, amount, price) REPLACE (
    order_date AS sls_order_dt, ship_date AS sls_ship_dt, due_date AS sls_due_dt,
    amount AS sls_sales, price AS sls_price
)
FROM sales_lines_raw_and_clean
