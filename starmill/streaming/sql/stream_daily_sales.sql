-- uses: delivered_sales_lines as crm_sales_details, silver_sales
WITH counting AS (
    SELECT *
    FROM silver_sales
    WHERE sls_ord_num IS NOT NULL
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY sls_ord_num)
)
SELECT sls_order_dt AS order_date, count(*) AS line_count, count(DISTINCT sls_ord_num) AS order_count,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM counting
GROUP BY ALL
