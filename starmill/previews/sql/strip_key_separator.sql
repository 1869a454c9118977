SELECT cid, replace(cid, '-', '') AS cleaned FROM erp_loc_a101
