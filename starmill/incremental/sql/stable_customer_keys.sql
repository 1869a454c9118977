WITH ids AS (
    SELECT DISTINCT cst_id, NULL::TIMESTAMP AS assigned_at FROM crm_cust_info
    UNION ALL
    SELECT cst_id, min(delivered_at) FROM crm_cust_delta ANTI JOIN crm_cust_info USING (cst_id) GROUP BY cst_id
)
SELECT cst_id AS customer_id, row_number() OVER (ORDER BY assigned_at NULLS FIRST, cst_id) AS customer_key, assigned_at
FROM ids
WHERE cst_id IS NOT NULL
