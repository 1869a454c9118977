-- uses: sales_lines_raw_and_clean
SELECT sls_sales, sls_quantity, sls_price, price AS cleaned,
    CASE
        WHEN sls_price <> 0 THEN abs(sls_price::BIGINT)
        WHEN sls_sales > 0 THEN sls_sales::BIGINT // nullif(sls_quantity, 0)
    END AS derived
FROM sales_lines_raw_and_clean
