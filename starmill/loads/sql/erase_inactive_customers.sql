-- uses: silver_customers, silver_sales, silver_demographics, silver_locations
WITH judged AS (
    SELECT cst_id, upper(rtrim(cst_key, ' ')) AS number,
        coalesce(cst_create_date < DATE '2022-01-01', false) AND NOT EXISTS (
            FROM silver_sales WHERE sls_cust_id = cst_id AND (sls_order_dt < DATE '2022-01-01') IS NOT TRUE
        ) AS is_inactive
    FROM silver_customers
),
erased AS (
    SELECT cst_id AS customer_id, if(bool_and(is_inactive) OVER (PARTITION BY number), number, NULL) AS freed
    FROM judged
    QUALIFY is_inactive
)
SELECT customer_id,
    (SELECT count(*) FROM crm_cust_info WHERE cst_id = customer_id) AS crm_rows,
    (SELECT count(*) FROM silver_demographics WHERE upper(rtrim(cid, ' ')) = freed) AS demographic_rows,
    (SELECT count(*) FROM silver_locations WHERE upper(rtrim(cid, ' ')) = freed) AS location_rows,
    (SELECT count(*) FROM silver_sales WHERE sls_cust_id = customer_id) AS lines_kept
FROM erased
