SELECT *, NULL::TIMESTAMP AS delivered_at FROM crm_sales_details
UNION ALL
SELECT * FROM crm_sales_delta WHERE sls_ord_num IS NOT NULL
