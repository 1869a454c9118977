-- uses: known_customer_sales
WITH visits AS (
    SELECT *, order_month = min(order_month) OVER (PARTITION BY sls_cust_id) AS is_first
    FROM (SELECT DISTINCT sls_cust_id, date_trunc('month', sls_order_dt)::DATE AS order_month FROM known_customer_sales)
),
expected AS (SELECT sls_cust_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, true AS bought FROM visits)
SELECT order_month,
    count(*) FILTER (is_first) AS new_customers,
    count(*) FILTER (NOT is_first AND bought) AS retained_customers,
    count(*) FILTER (NOT is_first AND bought IS NULL) AS returned_customers,
    count(*) FILTER (is_first IS NULL) AS lapsed_customers
FROM visits FULL JOIN expected USING (sls_cust_id, order_month)
WHERE order_month < DATE '2025-01-01'
GROUP BY order_month
