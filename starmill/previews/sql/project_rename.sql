-- uses: sales_lines_raw_and_clean
SELECT sls_ord_num AS order_number, order_date, ship_date AS shipping_date, due_date, amount AS sales_amount,
    sls_quantity AS quantity, price
FROM sales_lines_raw_and_clean
