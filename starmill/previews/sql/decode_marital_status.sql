SELECT cst_marital_status,
    coalesce(MAP {'M': 'Married', 'S': 'Single'}[upper(trim(cst_marital_status, ' '))], 'n/a') AS cleaned
FROM crm_cust_info
