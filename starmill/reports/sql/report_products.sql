-- uses: fact_sales
SELECT product_key, product_number, category, count(DISTINCT order_number) AS order_count,
    count(DISTINCT customer_key) AS customer_count, coalesce(sum(f.sales_amount), 0)::BIGINT AS sales_amount,
    coalesce(sum(f.quantity), 0)::BIGINT AS quantity,
    if(sum(f.quantity) > 0, coalesce(sum(f.sales_amount), 0) / sum(f.quantity), NULL) AS average_price,
    max(order_date) AS last_order_date
FROM dim_products LEFT JOIN fact_sales f USING (product_key)
GROUP BY product_key, product_number, category
