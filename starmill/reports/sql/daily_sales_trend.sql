-- uses: sales_with_products
WITH days AS (
    SELECT category, sls_order_dt AS order_date, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM sales_with_products
    WHERE sls_order_dt IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    sum(sales_amount) OVER (PARTITION BY category ORDER BY order_date RANGE INTERVAL 27 DAYS PRECEDING)::BIGINT
        AS trailing_28_days,
    sum(sales_amount) OVER (PARTITION BY category, year(order_date) ORDER BY order_date)::BIGINT AS year_to_date
FROM days
