SELECT cntry, replace(cntry, chr(13), '') AS cleaned FROM erp_loc_a101
