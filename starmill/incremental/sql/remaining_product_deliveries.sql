SELECT * FROM crm_prd_delta WHERE delivered_at::DATE <> DATE '2025-02-19'
