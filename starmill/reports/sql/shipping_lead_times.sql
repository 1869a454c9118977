-- uses: silver_sales, dim_customers
WITH lines AS (
    SELECT *, (sls_ship_dt - sls_order_dt)::INT AS lead_days
    FROM silver_sales LEFT JOIN dim_customers ON customer_id = sls_cust_id
    WHERE sls_ship_dt >= sls_order_dt
)
SELECT country, year(sls_order_dt)::INT AS order_year, count(*) AS line_count, avg(lead_days) AS mean_days,
    list_sort(list(lead_days))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(lead_days))[(95 * count(*) + 99) // 100] AS p95_days,
    count(*) FILTER (sls_ship_dt > sls_due_dt) AS shipped_after_due
FROM lines
GROUP BY country, order_year
