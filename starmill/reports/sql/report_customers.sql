-- uses: fact_sales
SELECT customer_key, customer_id, first_name, last_name, country, count(DISTINCT order_number) AS order_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM dim_customers LEFT JOIN fact_sales USING (customer_key)
GROUP BY ALL
