SELECT * FROM crm_cust_delta WHERE delivered_at::DATE <> DATE '2025-02-19'
