-- uses: sales_flat_table
SELECT * FROM sales_flat_table WHERE customer_key IS NULL OR product_key IS NULL
