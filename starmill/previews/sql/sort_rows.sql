-- uses: silver_products
SELECT * FROM silver_products ORDER BY prd_key NULLS FIRST, prd_start_dt NULLS FIRST, prd_id NULLS FIRST
