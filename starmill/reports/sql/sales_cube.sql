-- uses: sales_flat_table
SELECT grouping(order_year, country, category)::INT AS rolled_up, order_year, country, category,
    count(*) AS line_count, count(DISTINCT order_number) AS order_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (SELECT *, year(order_date)::INT AS order_year FROM sales_flat_table)
GROUP BY CUBE (order_year, country, category)
HAVING line_count > 0
