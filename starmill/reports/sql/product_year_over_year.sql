-- uses: sales_with_products
WITH years AS (
    SELECT product_key, year(sls_order_dt)::INT AS order_year, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM sales_with_products
    WHERE product_key IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, earlier.sales_amount AS previous_amount,
    if(earlier.sales_amount > 0, (this.sales_amount - earlier.sales_amount) / earlier.sales_amount, NULL) AS growth
FROM years this
LEFT JOIN years earlier ON earlier.product_key = this.product_key AND earlier.order_year = this.order_year - 1
