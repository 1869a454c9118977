-- uses: silver_customers, silver_locations
SELECT * EXCLUDE (cid)
FROM silver_customers LEFT JOIN silver_locations ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
