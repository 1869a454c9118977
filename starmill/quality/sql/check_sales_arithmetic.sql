-- uses: silver_sales
SELECT DISTINCT sls_sales, sls_quantity, sls_price
FROM silver_sales
WHERE (sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity * sls_price) IS NOT TRUE
