-- uses: check_customer_key_unique, check_product_key_unique, check_fact_orphans
WITH graded(check_name, rows_checked, finding_count) AS (
    SELECT 'customer_key_unique', (SELECT count(*) FROM dim_customers), count(*) FROM check_customer_key_unique
    UNION ALL SELECT 'product_key_unique', (SELECT count(*) FROM dim_products), count(*) FROM check_product_key_unique
    UNION ALL SELECT 'fact_orphans', (SELECT count(*) FROM fact_sales), count(*) FROM check_fact_orphans
)
SELECT *, if(finding_count = 0, 'pass', 'fail') AS status FROM graded
