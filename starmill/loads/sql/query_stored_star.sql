-- uses: sales_flat_table
SELECT year(order_date)::INT AS order_year, subcategory, maintenance, count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM sales_flat_table
GROUP BY ALL
