-- uses: sales_with_products
SELECT sls_ord_num, sls_prd_key, product_key FROM sales_with_products
