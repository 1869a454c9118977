SELECT cst_gndr, coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cleaned
FROM crm_cust_info
