-- uses: sales_with_products
WITH revenue AS (
    SELECT product_key, sum(sls_sales)::BIGINT AS sales_amount
    FROM sales_with_products
    WHERE product_key IS NOT NULL
    GROUP BY ALL
    HAVING sales_amount > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(sales_amount) OVER best_first AS so_far,
        sum(sales_amount) OVER () AS everything
    FROM revenue
    WINDOW best_first AS (ORDER BY sales_amount DESC, product_key)
)
SELECT product_key, sales_amount, sales_rank, so_far / everything AS cumulative_share,
    CASE
        WHEN (so_far - sales_amount) * 100 < everything * 80 THEN 'A'
        WHEN (so_far - sales_amount) * 100 < everything * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
