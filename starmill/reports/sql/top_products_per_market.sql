-- uses: sales_flat_table
WITH revenue AS (
    SELECT country, category, product_key, product_name, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM sales_flat_table
    WHERE product_key IS NOT NULL
    GROUP BY ALL
)
SELECT country, category,
    row_number() OVER (PARTITION BY country, category ORDER BY sales_amount DESC, product_key)::INT AS sales_rank,
    product_key, product_name, sales_amount
FROM revenue
QUALIFY sales_rank <= 5
