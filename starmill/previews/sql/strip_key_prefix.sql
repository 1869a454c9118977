SELECT cid, if(length(rtrim(cid, ' ')) > 10, trim(cid, ' ')[4:], cid) AS cleaned FROM erp_cust_az12
