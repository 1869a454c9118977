-- uses: sales_with_products
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, category, count(*) AS line_count,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount, coalesce(sum(sls_quantity), 0)::BIGINT AS quantity
FROM sales_with_products
GROUP BY ALL
