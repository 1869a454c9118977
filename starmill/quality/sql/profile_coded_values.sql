-- uses: silver_customers, silver_products, silver_demographics, silver_locations, silver_categories
WITH coded AS (
    SELECT 'cst_marital_status' AS column_name, cst_marital_status AS found_value FROM silver_customers
    UNION ALL SELECT 'prd_line', prd_line FROM silver_products
    UNION ALL SELECT 'gen', gen FROM silver_demographics
    UNION ALL SELECT 'cntry', cntry FROM silver_locations
    UNION ALL SELECT 'maintenance', maintenance FROM silver_categories
)
SELECT column_name, found_value, count(*) AS row_count FROM coded GROUP BY ALL
