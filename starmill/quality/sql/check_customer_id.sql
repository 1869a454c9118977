SELECT *
FROM (SELECT cst_id, count(*) AS duplicate_count FROM crm_cust_info GROUP BY ALL)
WHERE cst_id IS NULL OR duplicate_count > 1
