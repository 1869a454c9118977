-- uses: fact_sales
SELECT date_trunc('month', order_date)::DATE AS order_month,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count
FROM fact_sales
GROUP BY ALL
