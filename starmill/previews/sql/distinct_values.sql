-- uses: silver_products
SELECT DISTINCT cat_id, prd_line FROM silver_products
