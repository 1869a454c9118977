SELECT * FROM crm_sales_delta WHERE delivered_at::DATE <> DATE '2025-02-19'
