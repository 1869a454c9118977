-- uses: silver_products
SELECT *
FROM (SELECT prd_id, count(*) AS duplicate_count FROM silver_products GROUP BY ALL)
WHERE prd_id IS NULL OR duplicate_count > 1
