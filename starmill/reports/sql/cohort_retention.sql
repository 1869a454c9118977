-- uses: known_customer_sales
WITH lines AS (
    SELECT *, date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id))::DATE AS cohort_month
    FROM known_customer_sales
),
sizes AS (SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM lines GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, sls_order_dt)::INT AS months_since,
    count(DISTINCT sls_cust_id) AS active_customers, cohort_size, count(DISTINCT sls_cust_id) / cohort_size AS retention
FROM lines JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
