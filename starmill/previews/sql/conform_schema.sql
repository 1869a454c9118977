SELECT * EXCLUDE (delivered_at) FROM crm_prd_delta
