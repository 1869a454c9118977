-- uses: sales_flat_table
SELECT country, product_line, count(*) AS line_count, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM sales_flat_table
GROUP BY country, product_line
