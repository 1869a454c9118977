SELECT bdate, if(bdate > DATE '2025-01-01', NULL, bdate) AS cleaned FROM erp_cust_az12
