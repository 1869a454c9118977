SELECT * REPLACE (replace(maintenance, chr(13), '') AS maintenance) FROM erp_px_cat_g1v2
