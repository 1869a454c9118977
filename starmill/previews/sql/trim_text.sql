SELECT cst_lastname, trim(cst_lastname, ' ') AS cleaned FROM crm_cust_info
