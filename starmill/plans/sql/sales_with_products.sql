-- uses: silver_sales, dim_products
SELECT *
FROM silver_sales LEFT JOIN dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
