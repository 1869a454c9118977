WITH delivered AS (
    SELECT 'crm_cust_info' AS feed, delivered_at::DATE AS delivery_day FROM crm_cust_delta
    UNION ALL
    SELECT 'crm_prd_info', delivered_at::DATE FROM crm_prd_delta
    UNION ALL
    SELECT 'crm_sales_details', delivered_at::DATE FROM crm_sales_delta
),
days AS (
    SELECT unnest(
        generate_series(min(delivery_day), greatest(max(delivery_day), DATE '2025-03-02'), INTERVAL 1 DAY)
    )::DATE AS delivery_day
    FROM delivered
),
volumes AS (
    SELECT feed, delivery_day, count(delivered.feed) AS row_count
    FROM (SELECT unnest(['crm_cust_info', 'crm_prd_info', 'crm_sales_details']) AS feed, delivery_day FROM days)
    LEFT JOIN delivered USING (feed, delivery_day)
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN abs(row_count - usual_rows) < 20 THEN 'usual'
        WHEN row_count * 3 < usual_rows THEN 'light'
        WHEN row_count > usual_rows * 3 THEN 'heavy'
        ELSE 'usual'
    END AS finding
FROM (SELECT *, median(nullif(row_count, 0)) OVER (PARTITION BY feed) AS usual_rows FROM volumes)
