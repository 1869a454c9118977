-- uses: load_audit, fact_sales
SELECT step, layer, table_name, if(step < 9, 1, 2) AS written_in_run, rows_loaded AS row_count FROM load_audit
UNION ALL SELECT 13, 'gold', 'dim_customers', 2, count(*) FROM dim_customers
UNION ALL SELECT 14, 'gold', 'dim_products', 2, count(*) FROM dim_products
UNION ALL SELECT 15, 'gold', 'fact_sales', 2, count(*) FROM fact_sales
