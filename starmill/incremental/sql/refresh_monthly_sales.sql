-- uses: all_sales_lines as crm_sales_details, silver_sales
WITH lines AS (
    SELECT *, delivered_at IS NULL AS held_before,
        delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY sls_ord_num) AS held_after
    FROM silver_sales
)
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
    coalesce(sum(sls_sales) FILTER (held_before), 0)::BIGINT AS amount_before,
    count(*) FILTER (held_after) AS line_count, count(DISTINCT sls_ord_num) FILTER (held_after) AS order_count,
    coalesce(sum(sls_sales) FILTER (held_after), 0)::BIGINT AS sales_amount,
    bool_or(held_before <> held_after) AS touched
FROM lines
WHERE held_before OR held_after
GROUP BY order_month
