-- uses: silver_sales
WITH days AS (
    SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS report_date
)
SELECT report_date, count(sls_order_dt) AS open_lines, coalesce(sum(sls_sales), 0)::BIGINT AS open_amount
FROM days LEFT JOIN silver_sales ON sls_order_dt <= report_date AND report_date < sls_ship_dt
GROUP BY report_date
