SELECT DISTINCT * EXCLUDE (delivered_at) FROM crm_sales_delta
