-- uses: delivered_sales_lines as crm_sales_details, silver_sales
SELECT delivered_at::DATE AS delivery_day, count(*) AS line_count,
    count(*) FILTER (sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL) AS missing_dates,
    count(*) FILTER (sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt) AS misordered_dates,
    count(*) FILTER (
        (sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity * sls_price) IS NOT TRUE
    ) AS bad_arithmetic,
    count(*) FILTER (sls_order_dt < delivered_at::DATE - 7) AS late_lines
FROM silver_sales
GROUP BY delivery_day
