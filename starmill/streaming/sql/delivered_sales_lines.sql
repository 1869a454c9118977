SELECT * FROM crm_sales_delta
