-- uses: silver_products
SELECT prd_id, prd_cost FROM silver_products WHERE (prd_cost >= 0) IS NOT TRUE
