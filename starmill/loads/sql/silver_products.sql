-- uses: costed_products
SELECT * REPLACE (coalesce(prd_cost, 0) AS prd_cost) FROM costed_products
