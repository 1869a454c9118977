SELECT sls_ord_num, nullif(s.sls_due_dt, 0) AS sls_due_dt
FROM crm_sales_details s
WHERE s.sls_due_dt NOT BETWEEN 19000101 AND 20500101
